SELECT d.transaction_id, d.customer_id, d.property_id, h.property_type, h.region, h.valuation,
       d.status, d.start_date, strftime(d.start_date, '%Y-%m') AS start_month,
       CASE WHEN regexp_full_match(d.completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(d.completion_date, '%Y-%m-%d') AS DATE) END AS completion_date
FROM deals d
LEFT JOIN homes h ON d.property_id = h.property_id
