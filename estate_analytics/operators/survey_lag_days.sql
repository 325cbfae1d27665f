WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), done AS (
    SELECT *, CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END AS done_on FROM cur WHERE status = 'Completed'
), surveys AS (
    SELECT DISTINCT * FROM csat
), lags AS (
    SELECT strftime(d.done_on, '%Y-%m') AS completion_month,
           CAST(datediff('day', d.done_on, s.survey_date) AS INT) AS lag
    FROM done d JOIN surveys s ON d.transaction_id = s.transaction_id
    WHERE d.done_on IS NOT NULL
)
SELECT completion_month, CAST(count(*) AS BIGINT) AS num_surveys, avg(lag) AS avg_lag_days,
       min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       CAST(count(CASE WHEN lag < 0 THEN 1 END) AS BIGINT) AS num_before_completion
FROM lags
GROUP BY 1
