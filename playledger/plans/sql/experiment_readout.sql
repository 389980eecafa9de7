-- uses: exact_players
WITH tests (experiment, days, products) AS (
    VALUES ('first_day_offer', 1, ['starter_bundle']), ('bundle_content', 7, ['starter_bundle']),
           ('whale_event', 14, ['mega_pack', 'ultimate_bundle'])
), entrants AS (
    SELECT 'first_day_offer' AS experiment, user_pseudo_id AS player, first_seen_date AS entered FROM exact_players
    UNION ALL
    SELECT 'bundle_content', user_pseudo_id, min(event_date) FROM stage_gameplay
    WHERE event_name = 'iap_attempt' GROUP BY user_pseudo_id
    UNION ALL
    SELECT 'whale_event', user_pseudo_id, DATE '2018-09-01' FROM booked_purchases
    WHERE event_date < DATE '2018-09-01' GROUP BY user_pseudo_id
    QUALIFY sum(paid) >= (quantile_cont(sum(paid)::DOUBLE, 0.9) OVER ())::DECIMAL(28, 9)
), outcomes AS (
    SELECT experiment, md5(experiment || '|' || player)[1] > '7' AS treated,
           [ifnull(sum(paid), 0)::DOUBLE,
            ifnull(bool_or(list_contains(products, product_id)), false)::DOUBLE,
            (EXISTS (FROM stage_gameplay g WHERE g.user_pseudo_id = player AND g.event_date = entered + days))::DOUBLE]
               AS measured
    FROM entrants JOIN tests USING (experiment)
    LEFT JOIN booked_purchases b ON b.user_pseudo_id = player AND b.event_date - entered BETWEEN 0 AND days - 1
    WHERE entered + days <= (SELECT max(event_date) FROM stage_gameplay)
    GROUP BY experiment, player, entered, days
), lines AS (
    SELECT experiment, metric, treated, measured[place] AS x
    FROM (SELECT experiment, unnest(['revenue', 'conversion', 'retention']) AS metric, unnest([1, 2, 3]) AS place
          FROM tests)
    LEFT JOIN outcomes USING (experiment)
)
SELECT experiment, metric,
       count(*) FILTER (NOT treated) AS control_users, count(*) FILTER (treated) AS treatment_users,
       avg(x) FILTER (NOT treated) AS control_mean, avg(x) FILTER (treated) AS treatment_mean,
       treatment_mean - control_mean AS lift,
       sqrt(var_samp(x) FILTER (NOT treated) / control_users + var_samp(x) FILTER (treated) / treatment_users)
           AS lift_stderr
FROM lines
GROUP BY experiment, metric
