WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), per_customer AS (
    SELECT cur.customer_id, count(DISTINCT cur.transaction_id) AS num_completed,
           coalesce(CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_value
    FROM cur LEFT JOIN homes h ON cur.property_id = h.property_id
    WHERE cur.status = 'Completed' AND cur.customer_id IS NOT NULL
    GROUP BY cur.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, customer_id) AS INT) AS rank,
       customer_id, CAST(num_completed AS BIGINT) AS num_completed, total_value
FROM per_customer
ORDER BY total_value DESC, customer_id
LIMIT 100
