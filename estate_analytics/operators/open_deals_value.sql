WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT cur.current_stage, h.region,
       CAST(count(*) AS BIGINT) AS num_open,
       CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM cur LEFT JOIN homes h ON cur.property_id = h.property_id
WHERE cur.status IN ('Started', 'Under Offer')
GROUP BY ALL
