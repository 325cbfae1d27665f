SELECT status, CAST(count(*) AS BIGINT) AS num_rows,
       CASE lower(trim(status))
           WHEN 'started' THEN 'Started'
           WHEN 'under offer' THEN 'Under Offer'
           WHEN 'completed' THEN 'Completed'
           WHEN 'abandoned' THEN 'Abandoned'
       END AS canonical_status
FROM deals
GROUP BY status
