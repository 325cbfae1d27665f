SELECT strftime(start_date, '%Y-%m') AS start_month,
       CAST(count(*) AS BIGINT) AS num_transactions,
       CAST(count(CASE WHEN status = 'Abandoned' THEN 1 END) AS BIGINT) AS num_abandoned,
       count(CASE WHEN status = 'Abandoned' THEN 1 END) / count(*) * 100 AS drop_off_pct
FROM deals
GROUP BY 1
