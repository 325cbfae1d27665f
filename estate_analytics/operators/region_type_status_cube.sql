WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), joined AS (
    SELECT h.region, h.property_type, cur.status, h.valuation
    FROM cur LEFT JOIN homes h ON cur.property_id = h.property_id
)
SELECT region, property_type, status,
       CAST(GROUPING(region) + 2 * GROUPING(property_type) + 4 * GROUPING(status) AS INT) AS level,
       CAST(count(*) AS BIGINT) AS num_deals,
       CAST(sum(CAST(valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_value
FROM joined
GROUP BY CUBE (region, property_type, status)
