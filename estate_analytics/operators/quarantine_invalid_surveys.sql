WITH mx AS (
    SELECT transaction_id, max(updated_at) AS mu FROM deals GROUP BY transaction_id
), latest AS (
    SELECT d.transaction_id, bool_or(d.status = 'Abandoned') AS ab, max(d.start_date) AS sd
    FROM deals d JOIN mx ON d.transaction_id = mx.transaction_id AND d.updated_at = mx.mu
    GROUP BY d.transaction_id
), tagged AS (
    SELECT s.*,
           CASE
               WHEN s.score IS NULL OR s.score < 1 OR s.score > 5 THEN 'score'
               WHEN l.transaction_id IS NULL THEN 'orphan'
               WHEN coalesce(l.ab, false) THEN 'abandoned'
               WHEN s.survey_date < l.sd OR s.survey_date > DATE '2025-12-31' THEN 'date'
           END AS reason
    FROM csat s LEFT JOIN latest l ON s.transaction_id = l.transaction_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
