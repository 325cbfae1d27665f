WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), poor AS (
    SELECT DISTINCT * FROM csat WHERE score IN (1, 2)
)
SELECT p.survey_id, p.transaction_id, p.score, p.survey_date, p.comment, cur.solicitor_name, cur.status
FROM poor p LEFT JOIN cur ON p.transaction_id = cur.transaction_id
