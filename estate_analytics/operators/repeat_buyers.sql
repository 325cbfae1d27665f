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
)
SELECT customer_id, CAST(count(DISTINCT transaction_id) AS BIGINT) AS num_completed,
       min(done_on) AS first_completion, max(done_on) AS last_completion
FROM done
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT transaction_id) >= 2
