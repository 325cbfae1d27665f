WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
)
SELECT CAST(floor(h.valuation / 100000) * 100000 AS BIGINT) AS band, h.property_type,
       CAST(count(*) AS BIGINT) AS num_deals,
       CAST(count(CASE WHEN cur.status = 'Abandoned' THEN 1 END) AS BIGINT) AS num_abandoned,
       count(CASE WHEN cur.status = 'Abandoned' THEN 1 END) / count(*) * 100 AS drop_off_pct
FROM cur LEFT JOIN homes h ON cur.property_id = h.property_id
GROUP BY ALL
