WITH latest AS (
    SELECT 'customers' AS table_name, max(signup_date) AS latest_date FROM customers
    UNION ALL SELECT 'deals', max(start_date) FROM deals
    UNION ALL SELECT 'csat', max(survey_date) FROM csat
)
SELECT table_name, latest_date,
       CAST(datediff('day', latest_date, DATE '2025-12-31') AS INT) AS age_days,
       coalesce(datediff('day', latest_date, DATE '2025-12-31') > 28, true) AS is_stale
FROM latest
