WITH rows AS (
    SELECT DISTINCT * FROM csat
), delays AS (
    SELECT strftime(survey_date, '%Y-%m') AS survey_month,
           (epoch(received_at) - epoch(CAST(survey_date AS TIMESTAMP))) / 3600.0 AS delay_h
    FROM rows
)
SELECT survey_month,
       CAST(count(*) AS BIGINT) AS num_responses,
       avg(delay_h) AS avg_delay_hours,
       max(delay_h) AS max_delay_hours,
       CAST(count(CASE WHEN delay_h > 168 THEN 1 END) AS BIGINT) AS num_late,
       count(CASE WHEN delay_h > 168 THEN 1 END) / count(*) * 100 AS late_pct
FROM delays
GROUP BY 1
