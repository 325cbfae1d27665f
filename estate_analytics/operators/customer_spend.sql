SELECT d.customer_id,
       CAST(count(*) AS BIGINT) AS num_transactions,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_spent
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
GROUP BY d.customer_id
