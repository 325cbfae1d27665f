WITH distinct_rows AS (
    SELECT property_id, address, postcode, property_type, valuation, region, count(*) AS n
    FROM homes GROUP BY ALL
)
SELECT property_id, CAST(sum(n) AS BIGINT) AS num_rows, CAST(count(*) AS BIGINT) AS num_distinct_rows
FROM distinct_rows
GROUP BY property_id
HAVING count(*) >= 2
