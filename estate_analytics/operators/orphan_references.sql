SELECT 'deals.customer_id' AS link, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(CASE WHEN customer_id IS NULL THEN 1 END) AS BIGINT) AS num_null,
       CAST(count(CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN
                  (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 1 END) AS BIGINT) AS num_orphan
FROM deals
UNION ALL
SELECT 'deals.property_id', count(*), count(CASE WHEN property_id IS NULL THEN 1 END),
       count(CASE WHEN property_id IS NOT NULL AND property_id NOT IN
                  (SELECT property_id FROM homes WHERE property_id IS NOT NULL) THEN 1 END)
FROM deals
UNION ALL
SELECT 'csat.transaction_id', count(*), count(CASE WHEN transaction_id IS NULL THEN 1 END),
       count(CASE WHEN transaction_id IS NOT NULL AND transaction_id NOT IN
                  (SELECT transaction_id FROM deals WHERE transaction_id IS NOT NULL) THEN 1 END)
FROM csat
UNION ALL
SELECT 'deals.solicitor_name', count(*), count(CASE WHEN solicitor_name IS NULL THEN 1 END),
       count(CASE WHEN solicitor_name IS NOT NULL AND solicitor_name NOT IN
                  (SELECT solicitor_name FROM solicitor_teams WHERE solicitor_name IS NOT NULL) THEN 1 END)
FROM deals
