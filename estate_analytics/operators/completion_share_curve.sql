WITH cur AS (
    SELECT * FROM deals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, status DESC NULLS LAST, completion_date DESC NULLS LAST,
                 current_stage DESC NULLS LAST, customer_id DESC NULLS LAST,
                 property_id DESC NULLS LAST, solicitor_name DESC NULLS LAST,
                 start_date DESC NULLS LAST) = 1
), regions(name) AS (
    VALUES ('North West'), ('London'), ('South East'), ('Scotland'), ('East Midlands'),
           ('West Midlands'), ('South West'), ('Yorkshire and the Humber')
), types(name) AS (
    VALUES ('Flat'), ('Detached'), ('Terraced'), ('Semi-detached')
), statuses(name) AS (
    VALUES ('Started'), ('Under Offer'), ('Completed'), ('Abandoned')
), buyers AS (
    SELECT lower(trim(customer_id)) AS id,
           CASE WHEN count(DISTINCT name) = 1 THEN any_value(name) END AS buyer_region
    FROM customers LEFT JOIN regions ON lower(trim(region)) = lower(name)
    GROUP BY 1
), places AS (
    SELECT lower(trim(property_id)) AS id,
           CASE WHEN count(DISTINCT t.name) = 1 THEN any_value(t.name) END AS property_type,
           CASE WHEN count(DISTINCT r.name) = 1 THEN any_value(r.name) END AS home_region,
           CASE WHEN count(DISTINCT valuation) = 1 THEN any_value(valuation) END AS valuation
    FROM homes
    LEFT JOIN types t ON lower(trim(homes.property_type)) = lower(t.name)
    LEFT JOIN regions r ON lower(trim(homes.region)) = lower(r.name)
    GROUP BY 1
), teams AS (
    SELECT lower(trim(solicitor_name)) AS id,
           CASE WHEN count(DISTINCT team) = 1 THEN any_value(team) END AS team
    FROM solicitor_teams GROUP BY 1
), scores AS (
    SELECT transaction_id, count(*) AS num_surveys, avg(score) AS avg_score
    FROM (SELECT DISTINCT * FROM csat WHERE score BETWEEN 1 AND 5)
    GROUP BY 1
), dated AS (
    SELECT cur.* EXCLUDE (status, completion_date), statuses.name AS status,
           CASE WHEN regexp_full_match(completion_date, '\d{4}-\d{2}-\d{2}')
                    THEN CAST(try_strptime(completion_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(completion_date, '\d{2}/\d{2}/\d{4}')
                    THEN CAST(try_strptime(completion_date, '%d/%m/%Y') AS DATE)
           END AS completion_date,
           CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS updated_on
    FROM cur LEFT JOIN statuses ON lower(trim(cur.status)) = lower(statuses.name)
), mart AS (
    SELECT d.transaction_id, customer_id, property_id, solicitor_name, status, start_date, completion_date,
           CASE status WHEN 'Completed' THEN coalesce(completion_date, updated_on)
                       WHEN 'Abandoned' THEN updated_on END AS closed_date,
           buyer_region, property_type, home_region, valuation, team,
           coalesce(num_surveys, 0) AS num_surveys, avg_score
    FROM dated d
    LEFT JOIN buyers ON buyers.id = lower(trim(customer_id))
    LEFT JOIN places ON places.id = lower(trim(property_id))
    LEFT JOIN teams ON teams.id = lower(trim(solicitor_name))
    LEFT JOIN scores ON scores.transaction_id = d.transaction_id
), input AS (
    SELECT property_type, status, coalesce(closed_date <= DATE '2025-12-31', false) AS closed,
           least(coalesce(closed_date, DATE '2025-12-31'), DATE '2025-12-31') - start_date AS days
    FROM mart
    WHERE status IS NOT NULL AND start_date <= DATE '2025-12-31'
      AND (closed_date IS NULL OR closed_date >= start_date)
), steps AS (
    SELECT e.property_type, e.days,
           (SELECT count(*) FROM input i
            WHERE i.property_type IS NOT DISTINCT FROM e.property_type AND i.days >= e.days) AS at_risk,
           e.num_completed, e.num_abandoned
    FROM (SELECT property_type, days, count(*) FILTER (status = 'Completed') AS num_completed,
                 count(*) FILTER (status = 'Abandoned') AS num_abandoned
          FROM input WHERE closed GROUP BY ALL) e
), shares AS (
    SELECT *, product(1 - (num_completed + num_abandoned) / at_risk) OVER w AS open_share
    FROM steps WINDOW w AS (PARTITION BY property_type ORDER BY days)
), earlier AS (
    SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY property_type ORDER BY days) AS before FROM shares
)
SELECT property_type, CAST(days AS INTEGER) AS days, at_risk, num_completed, num_abandoned, open_share,
       sum(before * num_completed / at_risk) OVER w AS completed_share,
       sum(before * num_abandoned / at_risk) OVER w AS abandoned_share
FROM earlier WINDOW w AS (PARTITION BY property_type ORDER BY days)
