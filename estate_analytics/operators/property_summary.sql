SELECT region, property_type,
       CAST(count(*) AS BIGINT) AS num_properties,
       CAST(sum(CAST(valuation AS DECIMAL(18,2))) AS DOUBLE) / count(valuation) AS avg_valuation,
       min(valuation) AS min_valuation,
       max(valuation) AS max_valuation
FROM homes
GROUP BY region, property_type
