WITH tagged AS (
    SELECT *,
           CASE
               WHEN status IS NULL OR status NOT IN ('Started', 'Under Offer', 'Completed', 'Abandoned')
                   THEN 'status'
               WHEN (status = 'Completed'
                     AND NOT coalesce((CASE WHEN regexp_full_match(completion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE) END) BETWEEN start_date AND DATE '2025-12-31', false))
                 OR (status <> 'Completed' AND coalesce(completion_date <> 'N/A', true))
                   THEN 'completion'
               WHEN status = 'Completed' AND coalesce(current_stage <> 'N/A', true) THEN 'stage'
               WHEN customer_id IS NULL OR property_id IS NULL THEN 'reference'
           END AS reason
    FROM deals
)
SELECT * FROM tagged WHERE reason IS NOT NULL
