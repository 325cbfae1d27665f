SELECT property_id, address, property_type, region, valuation
FROM homes
WHERE valuation IS NOT NULL AND (valuation < 150000 OR valuation > 750000)
