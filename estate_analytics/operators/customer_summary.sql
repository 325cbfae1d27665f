WITH fs AS (
    SELECT c.customer_id, count(*) AS num_feedbacks, avg(s.score) AS avg_feedback_score
    FROM csat s
    LEFT JOIN deals d ON s.transaction_id = d.transaction_id
    LEFT JOIN customers c ON d.customer_id = c.customer_id
    GROUP BY c.customer_id
), sp AS (
    SELECT d.customer_id, count(*) AS num_transactions,
           CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
           CAST(sum(CAST(h.valuation AS DECIMAL(18,2))) AS DOUBLE) / count(h.valuation) AS avg_spent
    FROM deals d
    LEFT JOIN homes h ON d.property_id = h.property_id
    GROUP BY d.customer_id
)
SELECT c.customer_id, c.full_name, c.email, c.signup_date, c.region, c.source_channel,
       CAST(coalesce(fs.num_feedbacks, 0) AS BIGINT) AS num_feedbacks,
       coalesce(fs.avg_feedback_score, 0.0) AS avg_feedback_score,
       CAST(coalesce(sp.num_transactions, 0) AS BIGINT) AS num_transactions,
       coalesce(sp.total_spent, 0.0) AS total_spent,
       coalesce(sp.avg_spent, 0.0) AS avg_spent
FROM customers c
LEFT JOIN fs ON c.customer_id = fs.customer_id
LEFT JOIN sp ON c.customer_id = sp.customer_id
