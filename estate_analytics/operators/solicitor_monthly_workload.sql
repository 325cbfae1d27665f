WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT solicitor_name, strftime(start_date, '%Y-%m') AS start_month,
       CAST(count(*) AS BIGINT) AS num_started,
       CAST(count(CASE WHEN status = 'Completed' THEN 1 END) AS BIGINT) AS num_completed,
       CAST(count(CASE WHEN status = 'Abandoned' THEN 1 END) AS BIGINT) AS num_abandoned,
       CAST(count(CASE WHEN status IN ('Started', 'Under Offer') THEN 1 END) AS BIGINT) AS num_open
FROM cur
GROUP BY ALL
