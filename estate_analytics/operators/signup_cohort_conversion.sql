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
), units AS (
    SELECT DISTINCT customer_id, signup_date FROM customers
), flagged AS (
    SELECT u.signup_date,
           EXISTS (SELECT 1 FROM done d
                   WHERE d.customer_id = u.customer_id AND d.done_on IS NOT NULL
                     AND d.done_on BETWEEN u.signup_date AND u.signup_date + INTERVAL 180 DAY) AS converted
    FROM units u
)
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       CAST(count(*) AS BIGINT) AS num_customers,
       CAST(count(CASE WHEN converted THEN 1 END) AS BIGINT) AS num_converted,
       count(CASE WHEN converted THEN 1 END) / count(*) * 100 AS conversion_pct
FROM flagged
GROUP BY 1
