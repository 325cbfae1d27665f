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
SELECT property_id, transaction_id, customer_id, done_on AS completion_date,
       lag(transaction_id) OVER w AS prev_transaction_id,
       lag(customer_id) OVER w AS prev_customer_id,
       CAST(datediff('day', lag(done_on) OVER w, done_on) AS INT) AS days_since_prev
FROM done
WHERE property_id IS NOT NULL AND done_on IS NOT NULL
WINDOW w AS (PARTITION BY property_id ORDER BY done_on, transaction_id)
