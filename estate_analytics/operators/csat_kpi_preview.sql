SELECT * FROM (
WITH feedback AS (
    SELECT c.customer_id, s.score
    FROM csat s
    LEFT JOIN deals d ON s.transaction_id = d.transaction_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
), prop AS (
    SELECT c.customer_id, h.property_type
    FROM deals d
    LEFT JOIN homes h ON d.property_id = h.property_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
)
SELECT p.property_type,
       CAST(count(*) AS BIGINT) AS num_responses,
       avg(f.score) AS average_scores,
       CAST(count(CASE WHEN f.score = 5 THEN 1 END) AS BIGINT) AS perfect_score,
       count(CASE WHEN f.score = 5 THEN 1 END) / count(*) * 100 AS percent_perfect
FROM feedback f
LEFT JOIN prop p ON f.customer_id = p.customer_id
GROUP BY p.property_type
) AS kpi
ORDER BY property_type ASC NULLS FIRST
LIMIT 5
