WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), units AS (
    SELECT DISTINCT source_channel, customer_id FROM customers WHERE customer_id IS NOT NULL
), buyers AS (
    SELECT customer_id, max(CASE WHEN status = 'Completed' THEN 1 ELSE 0 END) AS done
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT u.source_channel,
       CAST(count(*) AS BIGINT) AS num_customers,
       CAST(count(b.customer_id) AS BIGINT) AS num_buyers,
       CAST(count(CASE WHEN b.done = 1 THEN 1 END) AS BIGINT) AS num_completed_buyers,
       count(CASE WHEN b.done = 1 THEN 1 END) / count(*) * 100 AS conversion_pct
FROM units u LEFT JOIN buyers b ON u.customer_id = b.customer_id
GROUP BY u.source_channel
