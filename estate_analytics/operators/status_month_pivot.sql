WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT strftime(start_date, '%Y-%m') AS start_month,
       CAST(count(CASE WHEN status = 'Started' THEN 1 END) AS BIGINT) AS started,
       CAST(count(CASE WHEN status = 'Under Offer' THEN 1 END) AS BIGINT) AS under_offer,
       CAST(count(CASE WHEN status = 'Completed' THEN 1 END) AS BIGINT) AS completed,
       CAST(count(CASE WHEN status = 'Abandoned' THEN 1 END) AS BIGINT) AS abandoned,
       CAST(count(CASE WHEN status IS NULL OR status NOT IN ('Started', 'Under Offer', 'Completed', 'Abandoned')
                       THEN 1 END) AS BIGINT) AS other
FROM cur
GROUP BY 1
