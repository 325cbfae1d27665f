WITH RECURSIVE cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), links AS (
    SELECT DISTINCT 'c:' || customer_id AS u, 'p:' || property_id AS v
    FROM cur
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND property_id IS NOT NULL
), both_ways AS (
    SELECT u, v FROM links UNION SELECT v, u FROM links
), nodes AS (
    SELECT DISTINCT u AS id FROM both_ways
), reach(id, r) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, both_ways.v FROM reach JOIN both_ways ON reach.r = both_ways.u
), comps AS (
    SELECT id, min(r) AS comp FROM reach GROUP BY id
), sizes AS (
    SELECT comp,
           count(CASE WHEN id LIKE 'c:%' THEN 1 END) AS num_customers,
           count(CASE WHEN id LIKE 'p:%' THEN 1 END) AS num_properties
    FROM comps GROUP BY comp
)
SELECT substr(c.id, 3) AS customer_id, substr(c.comp, 3) AS component_id,
       CAST(s.num_customers AS BIGINT) AS num_customers, CAST(s.num_properties AS BIGINT) AS num_properties
FROM comps c JOIN sizes s ON c.comp = s.comp
WHERE c.id LIKE 'c:%'
