SELECT c.customer_id, d.transaction_id, c.full_name, c.email, c.region,
       s.score, d.solicitor_name, s.comment AS feedback, s.survey_date
FROM csat s
LEFT JOIN deals d ON s.transaction_id = d.transaction_id
LEFT JOIN customers c ON d.customer_id = c.customer_id
