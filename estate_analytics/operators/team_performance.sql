WITH pairs AS (
    SELECT DISTINCT solicitor_name, team FROM solicitor_teams
), deal_rows AS (
    SELECT coalesce(p.team, d.solicitor_name) AS team, d.status,
           CASE WHEN d.status = 'Completed'
                THEN datediff('day', d.start_date, CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) END AS days
    FROM deals d LEFT JOIN pairs p ON d.solicitor_name = p.solicitor_name
), work AS (
    SELECT team, count(*) AS n,
           count(CASE WHEN status = 'Completed' THEN 1 END) AS n_done,
           count(CASE WHEN status = 'Abandoned' THEN 1 END) AS n_lost,
           avg(days) AS avg_days
    FROM deal_rows GROUP BY team
), feedback AS (
    SELECT coalesce(p.team, d.solicitor_name) AS team, s.score
    FROM csat s
    LEFT JOIN deals d ON s.transaction_id = d.transaction_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
    LEFT JOIN pairs p ON d.solicitor_name = p.solicitor_name
    WHERE d.solicitor_name IS NOT NULL
), scores AS (
    SELECT team, avg(score) AS avg_score FROM feedback GROUP BY team
)
SELECT w.team, CAST(w.n AS BIGINT) AS num_transactions, CAST(w.n_done AS BIGINT) AS num_completed,
       CAST(w.n_lost AS BIGINT) AS num_abandoned, w.n_done / w.n * 100 AS completion_pct,
       w.avg_days, s.avg_score
FROM work w LEFT JOIN scores s ON w.team = s.team
