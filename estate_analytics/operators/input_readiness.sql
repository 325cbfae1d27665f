WITH counts AS (
    SELECT 'customers' AS table_name, count(*) AS num_rows FROM customers
    UNION ALL SELECT 'homes', count(*) FROM homes
    UNION ALL SELECT 'deals', count(*) FROM deals
    UNION ALL SELECT 'csat', count(*) FROM csat
)
SELECT table_name, CAST(num_rows AS BIGINT) AS num_rows, num_rows > 0 AS is_ready FROM counts
