SELECT event_date,
       count(*) AS row_count,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (user_pseudo_id IS NULL OR price_usd IS NULL) AS faulty_rows,
       ifnull(sum(price_usd::DECIMAL(28, 8)), 0)::DOUBLE AS revenue_usd
FROM iap_events
GROUP BY ALL
