WITH checks AS (
    SELECT 'ad_events' AS table_name, unnest([
        {name: 'not_empty', seen: count(*)::DOUBLE, low: 1e0, high: 1e300},
        {name: 'row_band', seen: count(*), low: 200000, high: 400000},
        {name: 'null_user', seen: count(*) - count(user_pseudo_id), low: 0, high: 0},
        {name: 'null_timestamp', seen: count(*) - count(event_timestamp_us), low: 0, high: 0},
        {name: 'not_synthetic', seen: count(*) FILTER (NOT is_synthetic), low: 0, high: 0}
    ], recursive := true)
    FROM ad_events
    UNION ALL
    SELECT 'iap_events', unnest([
        {name: 'not_empty', seen: count(*)::DOUBLE, low: 1e0, high: 1e300},
        {name: 'row_band', seen: count(*), low: 800, high: 2000},
        {name: 'null_user', seen: count(*) - count(user_pseudo_id), low: 0, high: 0},
        {name: 'null_price', seen: count(*) - count(price_usd), low: 0, high: 0},
        {name: 'off_ladder', seen: count(price_usd) FILTER (NOT on_ladder), low: 0, high: 0},
        {name: 'bad_segment', seen: count(*) FILTER (NOT known_segment), low: 0, high: 0},
        {name: 'whale_share', seen: sum(paid * by_whale) / nullif(sum(paid), 0), low: 0.60, high: 0.85}
    ], recursive := true)
    FROM (
        SELECT *, price_usd::DECIMAL(28, 8) AS paid,
               price_usd IN (SELECT price_usd FROM price_ladder) AS on_ladder,
               payer_segment IN ('whale', 'dolphin', 'minnow') AS known_segment,
               (payer_segment IS NOT DISTINCT FROM 'whale')::TINYINT AS by_whale
        FROM iap_events
    )
)
SELECT table_name, name AS check_name, seen AS observed, ifnull(seen BETWEEN low AND high, true) AS passed FROM checks
