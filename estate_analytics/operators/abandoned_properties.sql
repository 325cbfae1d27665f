WITH ct AS (
    SELECT h.property_id, h.valuation, d.start_date
    FROM deals d
    LEFT JOIN customers c ON d.customer_id = c.customer_id
    LEFT JOIN homes h ON d.property_id = h.property_id
    WHERE d.status = 'Abandoned'
), g AS (
    SELECT property_id, strftime(start_date, '%Y-%m') AS month,
           count(*) AS num_properties,
           CAST(sum(CAST(valuation AS DECIMAL(18,2))) AS DOUBLE) / count(valuation) AS avg_valuation
    FROM ct
    GROUP BY ALL
)
SELECT h.property_type, g.property_id, g.month,
       CAST(g.num_properties AS BIGINT) AS num_properties, g.avg_valuation
FROM g
LEFT JOIN homes h ON g.property_id = h.property_id
ORDER BY g.month ASC NULLS FIRST
