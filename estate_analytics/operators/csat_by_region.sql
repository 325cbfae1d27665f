WITH feedback AS (
    SELECT c.customer_id, d.transaction_id, c.region, s.score, d.solicitor_name, s.survey_date
    FROM csat s
    LEFT JOIN deals d ON s.transaction_id = d.transaction_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
)
SELECT region,
       CAST(count(*) AS BIGINT) AS num_responses,
       avg(score) AS average_scores,
       CAST(count(CASE WHEN score = 5 THEN 1 END) AS BIGINT) AS perfect_score,
       count(CASE WHEN score = 5 THEN 1 END) / count(*) * 100 AS percent_perfect
FROM feedback
GROUP BY region
