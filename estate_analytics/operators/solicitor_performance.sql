WITH work AS (
    SELECT solicitor_name,
           count(*) AS n,
           count(CASE WHEN status = 'Completed' THEN 1 END) AS n_done,
           count(CASE WHEN status = 'Abandoned' THEN 1 END) AS n_lost,
           avg(CASE WHEN status = 'Completed'
                    THEN datediff('day', start_date, CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) END) AS avg_days
    FROM deals
    GROUP BY solicitor_name
), scores AS (
    SELECT d.solicitor_name, avg(s.score) AS avg_score
    FROM csat s
    LEFT JOIN deals d ON s.transaction_id = d.transaction_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
    WHERE d.solicitor_name IS NOT NULL
    GROUP BY d.solicitor_name
)
SELECT w.solicitor_name,
       CAST(w.n AS BIGINT) AS num_transactions,
       CAST(w.n_done AS BIGINT) AS num_completed,
       CAST(w.n_lost AS BIGINT) AS num_abandoned,
       w.n_done / w.n * 100 AS completion_pct,
       w.avg_days,
       s.avg_score
FROM work w LEFT JOIN scores s ON w.solicitor_name = s.solicitor_name
