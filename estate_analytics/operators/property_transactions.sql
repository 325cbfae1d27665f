SELECT d.transaction_id, c.customer_id, c.full_name, c.email,
       h.property_id, h.address, h.property_type, h.valuation,
       d.status, d.start_date, d.completion_date, d.solicitor_name
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
LEFT JOIN customers c ON d.customer_id = c.customer_id
