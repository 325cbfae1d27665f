WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), done AS (
    SELECT *, CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END AS done_on FROM cur WHERE status = 'Completed'
), by_month AS (
    SELECT strftime(done.done_on, '%Y-%m') AS completion_month,
           count(*) AS num_completed,
           CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
           CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_value
    FROM done LEFT JOIN homes h ON done.property_id = h.property_id
    WHERE done.done_on IS NOT NULL
    GROUP BY 1
)
SELECT completion_month, CAST(num_completed AS BIGINT) AS num_completed, total_value, avg_value
FROM by_month
