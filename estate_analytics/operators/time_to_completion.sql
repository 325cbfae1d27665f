WITH facts AS (
    SELECT h.property_type, h.region, d.status, d.start_date,
           CASE WHEN regexp_full_match(d.completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(d.completion_date, '%Y-%m-%d') AS DATE) END AS done_on
    FROM deals d LEFT JOIN homes h ON d.property_id = h.property_id
), days AS (
    SELECT property_type, region, CAST(datediff('day', start_date, done_on) AS INT) AS days
    FROM facts
    WHERE status = 'Completed' AND start_date IS NOT NULL AND done_on IS NOT NULL
)
SELECT property_type, region, CAST(count(*) AS BIGINT) AS num_completed, avg(days) AS avg_days,
       min(days) AS min_days, max(days) AS max_days
FROM days
GROUP BY ALL
