WITH states AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, updated_at
        ORDER BY status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT transaction_id, row_number() OVER w AS version, customer_id, property_id, solicitor_name, status,
       start_date, completion_date, current_stage, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM states WINDOW w AS (PARTITION BY transaction_id ORDER BY updated_at)
