WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), counts AS (
    SELECT h.region, cur.solicitor_name, count(*) AS num_completed
    FROM cur JOIN homes h ON cur.property_id = h.property_id
    WHERE cur.status = 'Completed' AND cur.solicitor_name IS NOT NULL
    GROUP BY ALL
)
SELECT region, CAST(rank AS INT) AS rank, solicitor_name, CAST(num_completed AS BIGINT) AS num_completed
FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY num_completed DESC, solicitor_name) AS rank
    FROM counts
)
WHERE rank <= 5
