SELECT d.transaction_id, c.customer_id, c.full_name, c.email,
       h.property_id, h.address, h.valuation, d.status, d.start_date,
       CASE WHEN regexp_full_match(d.completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(d.completion_date, '%Y-%m-%d') AS DATE) END AS completion_date
FROM deals d
LEFT JOIN customers c ON d.customer_id = c.customer_id
LEFT JOIN homes h ON d.property_id = h.property_id
