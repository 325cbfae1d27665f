WITH distinct_rows AS (
    SELECT customer_id, full_name, email, signup_date, region, source_channel, count(*) AS n
    FROM customers GROUP BY ALL
)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS num_rows, CAST(count(*) AS BIGINT) AS num_distinct_rows,
       CAST(count(DISTINCT full_name) AS BIGINT) AS num_names
FROM distinct_rows
GROUP BY customer_id
HAVING count(*) >= 2
