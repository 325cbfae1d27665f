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
)
SELECT id AS customer_id, cluster_id,
       CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM clusters
