SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(customer_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'full_name' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(full_name) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(full_name, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(email) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(email, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(signup_date) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(region) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(region, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'source_channel' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(source_channel) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(source_channel, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM customers
UNION ALL
SELECT 'homes' AS table_name, 'property_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(property_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(property_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'homes' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(address) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(address, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'homes' AS table_name, 'postcode' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(postcode) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(postcode, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'homes' AS table_name, 'property_type' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(property_type) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(property_type, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'homes' AS table_name, 'valuation' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(valuation) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'homes' AS table_name, 'region' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(region) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(region, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM homes
UNION ALL
SELECT 'deals' AS table_name, 'transaction_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(transaction_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(transaction_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(customer_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'property_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(property_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(property_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'solicitor_name' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(solicitor_name) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(solicitor_name, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(status) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(status, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'start_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(start_date) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'completion_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(completion_date) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(completion_date, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'current_stage' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(current_stage) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(current_stage, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(updated_at) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM deals
UNION ALL
SELECT 'csat' AS table_name, 'survey_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(survey_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(survey_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'csat' AS table_name, 'transaction_id' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(transaction_id) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(transaction_id, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'csat' AS table_name, 'survey_date' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(survey_date) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'csat' AS table_name, 'score' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(score) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'csat' AS table_name, 'comment' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(comment) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(comment, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'csat' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(received_at) AS BIGINT) AS num_null, CAST(0 AS BIGINT) AS num_blank
FROM csat
UNION ALL
SELECT 'solicitor_teams' AS table_name, 'solicitor_name' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(solicitor_name) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(solicitor_name, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM solicitor_teams
UNION ALL
SELECT 'solicitor_teams' AS table_name, 'team' AS column_name, CAST(count(*) AS BIGINT) AS num_rows,
       CAST(count(*) - count(team) AS BIGINT) AS num_null, CAST(count(CASE WHEN regexp_full_match(team, '\s*') THEN 1 END) AS BIGINT) AS num_blank
FROM solicitor_teams
