SELECT h.property_type, d.status,
       CAST(count(*) AS BIGINT) AS num_transactions,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_valuation
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
GROUP BY h.property_type, d.status
