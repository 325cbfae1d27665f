WITH mx AS (
    SELECT transaction_id, max(updated_at) AS mu FROM deals GROUP BY transaction_id
), latest AS (
    SELECT d.transaction_id, bool_or(d.status = 'Abandoned') AS ab, max(d.start_date) AS sd
    FROM deals d JOIN mx ON d.transaction_id = mx.transaction_id AND d.updated_at = mx.mu
    GROUP BY d.transaction_id
), flags AS (
    SELECT l.transaction_id IS NULL AS orphan,
           coalesce(l.ab, false) AS abandoned_deal,
           coalesce(s.survey_date < l.sd, false) AS before_start,
           coalesce(s.survey_date > DATE '2025-12-31', false) AS after_as_of,
           s.score IS NULL OR s.score < 1 OR s.score > 5 AS bad_score
    FROM csat s LEFT JOIN latest l ON s.transaction_id = l.transaction_id
)
SELECT 'orphan' AS anomaly, CAST(count(CASE WHEN orphan THEN 1 END) AS BIGINT) AS num_rows FROM flags
UNION ALL SELECT 'abandoned_deal', count(CASE WHEN abandoned_deal THEN 1 END) FROM flags
UNION ALL SELECT 'before_start', count(CASE WHEN before_start THEN 1 END) FROM flags
UNION ALL SELECT 'after_as_of', count(CASE WHEN after_as_of THEN 1 END) FROM flags
UNION ALL SELECT 'bad_score', count(CASE WHEN bad_score THEN 1 END) FROM flags
