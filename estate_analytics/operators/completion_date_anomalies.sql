WITH kinds AS (
    SELECT CASE
               WHEN status = 'Completed' AND (CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'not_a_date'
               WHEN status = 'Completed' AND (CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) < start_date THEN 'before_start'
               WHEN status = 'Completed' AND (CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) > DATE '2025-12-31' THEN 'after_as_of'
               WHEN coalesce(status <> 'Completed', true) AND (CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL THEN 'date_on_open'
               WHEN coalesce(status <> 'Completed', true) AND coalesce(completion_date <> 'N/A', true)
                   THEN 'bad_sentinel'
           END AS kind
    FROM deals
), names(anomaly) AS (
    VALUES ('not_a_date'), ('before_start'), ('after_as_of'), ('date_on_open'), ('bad_sentinel')
)
SELECT n.anomaly, CAST(count(k.kind) AS BIGINT) AS num_rows
FROM names n LEFT JOIN kinds k ON k.kind = n.anomaly
GROUP BY n.anomaly
