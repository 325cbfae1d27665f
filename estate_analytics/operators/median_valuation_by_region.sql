SELECT region, CAST(count(*) AS BIGINT) AS num_properties, median(valuation) AS median_valuation
FROM (SELECT DISTINCT * FROM homes) h
WHERE valuation IS NOT NULL
GROUP BY region
