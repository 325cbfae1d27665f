SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS rows_out
UNION ALL SELECT 'homes', (SELECT count(*) FROM homes), (SELECT count(*) FROM (SELECT DISTINCT * FROM homes))
UNION ALL SELECT 'deals', (SELECT count(*) FROM deals), (SELECT count(*) FROM (SELECT DISTINCT * FROM deals))
UNION ALL SELECT 'csat', (SELECT count(*) FROM csat), (SELECT count(*) FROM (SELECT DISTINCT * FROM csat))
UNION ALL SELECT 'solicitor_teams', (SELECT count(*) FROM solicitor_teams),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM solicitor_teams))
