WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT c.region AS customer_region, h.region AS home_region,
       CAST(count(*) AS BIGINT) AS num_deals,
       CAST(count(CASE WHEN c.region = h.region THEN 1 END) AS BIGINT) AS num_same
FROM cur
JOIN customers c ON cur.customer_id = c.customer_id
JOIN homes h ON cur.property_id = h.property_id
WHERE cur.status = 'Completed'
GROUP BY ALL
