SELECT c.customer_id,
       CAST(count(*) AS BIGINT) AS num_feedbacks,
       avg(s.score) AS avg_feedback_score
FROM csat s
LEFT JOIN deals d ON s.transaction_id = d.transaction_id
LEFT JOIN customers c ON d.customer_id = c.customer_id
GROUP BY c.customer_id
