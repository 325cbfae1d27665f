SELECT h.property_type, strftime(d.start_date, '%Y-%m') AS start_month,
       CAST(count(*) AS BIGINT) AS num_sales,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_revenue
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
WHERE d.status = 'Completed'
GROUP BY ALL
ORDER BY start_month ASC NULLS FIRST
