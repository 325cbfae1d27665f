-- Every distinct survey with the latest deal state recorded before the end of its day.
WITH history AS (
    SELECT transaction_id, updated_at, status, current_stage, solicitor_name,
           row_number() OVER (
               PARTITION BY transaction_id, updated_at
               ORDER BY status DESC NULLS LAST, completion_date DESC NULLS LAST, current_stage DESC NULLS LAST,
                        customer_id DESC NULLS LAST, property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST
           ) AS choice
    FROM deals
),
surveys AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM csat)
),
matched AS (
    SELECT s.n, s.survey_id, s.transaction_id, s.survey_date, s.score,
           h.status, h.current_stage, h.solicitor_name, h.updated_at AS state_since,
           row_number() OVER (PARTITION BY s.n ORDER BY h.updated_at DESC NULLS LAST) AS latest
    FROM surveys s
    LEFT JOIN history h
      ON h.transaction_id = s.transaction_id AND h.choice = 1
     AND h.updated_at < CAST(s.survey_date + 1 AS TIMESTAMP)
)
SELECT survey_id, transaction_id, survey_date, score, status, current_stage, solicitor_name, state_since
FROM matched
WHERE latest = 1
