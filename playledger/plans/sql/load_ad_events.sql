SELECT load_date,
       count(*) AS row_count,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (user_pseudo_id IS NULL OR event_timestamp_us IS NULL OR NOT is_synthetic) AS faulty_rows,
       ifnull(sum(revenue_usd::DECIMAL(28, 8)) FILTER (event_name = 'ad_revenue'), 0)::DOUBLE AS revenue_usd
FROM ad_events
GROUP BY ALL
