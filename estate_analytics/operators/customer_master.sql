WITH RECURSIVE nodes AS (
    SELECT DISTINCT customer_id AS id FROM customers WHERE customer_id IS NOT NULL
), mails AS (
    SELECT DISTINCT customer_id AS id, lower(trim(email)) AS mail
    FROM customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''
), links AS (
    SELECT a.id AS u, b.id AS v FROM mails a JOIN mails b ON a.mail = b.mail
), reach(id, r) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.v FROM reach JOIN links ON reach.r = links.u
), clusters AS (
    SELECT id, min(r) AS cluster_id FROM reach GROUP BY id
), cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), members AS (
    SELECT cluster_id, customers.* FROM clusters JOIN customers ON customer_id = id
)
SELECT cluster_id, count(DISTINCT customer_id) AS num_ids, min(signup_date) AS first_signup_date,
       (SELECT trim(full_name) FROM members m WHERE m.cluster_id = c.cluster_id AND trim(full_name) <> ''
        ORDER BY signup_date DESC NULLS LAST, trim(full_name) DESC LIMIT 1) AS full_name,
       (SELECT trim(email) FROM members m WHERE m.cluster_id = c.cluster_id AND trim(email) <> ''
        ORDER BY signup_date DESC NULLS LAST, trim(email) DESC LIMIT 1) AS email,
       (SELECT trim(region) FROM members m WHERE m.cluster_id = c.cluster_id AND trim(region) <> ''
        ORDER BY signup_date DESC NULLS LAST, trim(region) DESC LIMIT 1) AS region,
       (SELECT trim(source_channel) FROM members m WHERE m.cluster_id = c.cluster_id AND trim(source_channel) <> ''
        ORDER BY signup_date DESC NULLS LAST, trim(source_channel) DESC LIMIT 1) AS source_channel,
       (SELECT count(*) FROM cur JOIN clusters k ON cur.customer_id = k.id WHERE k.cluster_id = c.cluster_id) AS num_deals
FROM members c
GROUP BY cluster_id
