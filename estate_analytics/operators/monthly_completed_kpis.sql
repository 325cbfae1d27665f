SELECT h.property_type, h.region, strftime(d.start_date, '%Y-%m') AS start_month,
       CAST(count(*) AS BIGINT) AS num_transactions,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       max(h.valuation) AS max_value,
       min(h.valuation) AS min_value,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_value
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
WHERE d.status = 'Completed'
GROUP BY ALL
