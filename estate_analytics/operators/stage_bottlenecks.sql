SELECT current_stage,
       CAST(count(*) AS BIGINT) AS num_open,
       avg(datediff('day', start_date, DATE '2025-12-31')) AS avg_age_days,
       CAST(max(datediff('day', start_date, DATE '2025-12-31')) AS INT) AS max_age_days
FROM deals
WHERE status IN ('Started', 'Under Offer')
GROUP BY current_stage
