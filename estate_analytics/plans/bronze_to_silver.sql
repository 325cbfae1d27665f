SELECT 'customer_transactions' AS table_name, CAST((SELECT count(*) FROM deals d LEFT JOIN customers c ON d.customer_id = c.customer_id LEFT JOIN homes h ON d.property_id = h.property_id) AS BIGINT) AS num_rows
UNION ALL SELECT 'customer_feedback', (SELECT count(*) FROM csat s LEFT JOIN deals d ON s.transaction_id = d.transaction_id LEFT JOIN customers c ON d.customer_id = c.customer_id)
UNION ALL SELECT 'property_transactions', (SELECT count(*) FROM deals d LEFT JOIN customers c ON d.customer_id = c.customer_id LEFT JOIN homes h ON d.property_id = h.property_id)
UNION ALL SELECT 'customer_summary', (SELECT count(*) FROM customers)
UNION ALL SELECT 'property_summary', (SELECT count(*) FROM (SELECT 1 FROM homes GROUP BY region, property_type))
UNION ALL SELECT 'transaction_summary', (SELECT count(*) FROM (SELECT 1 FROM deals d LEFT JOIN homes h ON d.property_id = h.property_id GROUP BY h.property_type, d.status))
