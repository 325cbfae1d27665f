WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), done AS (
    SELECT start_date,
           CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END AS done_on
    FROM cur WHERE status = 'Completed'
)
SELECT strftime(done_on, '%Y-%m') AS completion_month,
       CAST(count(*) AS BIGINT) AS num_completed,
       avg(datediff('day', start_date, done_on)) AS avg_days,
       CAST(min(datediff('day', start_date, done_on)) AS INT) AS min_days,
       CAST(max(datediff('day', start_date, done_on)) AS INT) AS max_days
FROM done
WHERE done_on IS NOT NULL AND done_on >= start_date
GROUP BY 1
