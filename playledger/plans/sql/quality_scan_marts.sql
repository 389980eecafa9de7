-- uses: fct_retention_cohorts
WITH checks AS (
    SELECT 'fct_revenue_daily' AS table_name, unnest([
        {name: 'not_empty', seen: count(*)::DOUBLE, low: 1e0, high: 1e300},
        {name: 'row_band', seen: count(*), low: 30000, high: 50000},
        {name: 'null_user', seen: count(*) - count(user_pseudo_id), low: 0, high: 0},
        {name: 'null_date', seen: count(*) - count(event_date), low: 0, high: 0},
        {name: 'duplicate_key', seen: count(*) FILTER (copies > 1), low: 0, high: 0},
        {name: 'negative_revenue', seen: count(*) FILTER (least(ad_revenue_usd, iap_revenue_usd) < 0), low: 0, high: 0},
        {name: 'date_coverage',
         seen: if(min(event_date) > DATE '2018-08-05' OR max(event_date) < DATE '2018-10-01', 1, 0), low: 0, high: 0}
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY event_date, user_pseudo_id) AS copies FROM exact_fact)
    UNION ALL
    SELECT 'dim_players', unnest([
        {name: 'not_empty', seen: count(*)::DOUBLE, low: 1e0, high: 1e300},
        {name: 'row_band', seen: count(*), low: 8000, high: 12000},
        {name: 'duplicate_key', seen: count(*) FILTER (copies > 1), low: 0, high: 0},
        {name: 'null_segment', seen: count(*) - count(payer_segment), low: 0, high: 0},
        {name: 'bad_segment',
         seen: count(*) FILTER (payer_segment NOT IN ('whale', 'dolphin', 'minnow', 'non_payer')), low: 0, high: 0},
        {name: 'payer_flag', seen: count(*) FILTER (is_payer = (first_purchase_date IS NULL)), low: 0, high: 0},
        {name: 'conversion', seen: avg(is_payer::INT), low: 0.02, high: 0.05}
    ], recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY user_pseudo_id) AS copies FROM exact_players)
    UNION ALL
    SELECT 'fct_retention_cohorts', unnest([
        {name: 'not_empty', seen: count(*)::DOUBLE, low: 1e0, high: 1e300},
        {name: 'null_rate', seen: count(*) - count(retention_rate), low: 0, high: 0},
        {name: 'rate_range', seen: count(*) FILTER (retention_rate NOT BETWEEN 0 AND 1), low: 0, high: 0},
        {name: 'day0_rate', seen: count(*) FILTER (day_offset = 0 AND retention_rate < 0.999), low: 0, high: 0}
    ], recursive := true)
    FROM fct_retention_cohorts
)
SELECT table_name, name AS check_name, seen AS observed, ifnull(seen BETWEEN low AND high, true) AS passed FROM checks
