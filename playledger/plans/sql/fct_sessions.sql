-- uses: stage_gameplay, stage_ads, stage_purchases
WITH happenings AS (
    FROM (
        SELECT *, 'game' AS feed FROM stage_gameplay
        UNION ALL BY NAME SELECT *, 'ad' AS feed FROM stage_ads
        UNION ALL BY NAME SELECT *, 'store' AS feed FROM stage_purchases
    )
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL AND event_timestamp_us IS NOT NULL
), paused AS (
    SELECT *, event_timestamp_us
              - lag(event_timestamp_us) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_us) AS pause
    FROM happenings
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp_us)
              AS session_number
    FROM paused
)
SELECT user_pseudo_id, session_number, min(event_timestamp_us) AS start_us, max(event_timestamp_us) AS end_us,
       count(*) FILTER (feed = 'game') AS gameplay_event_count,
       ifnull(sum(engagement_time_msec), 0)::BIGINT AS engagement_time_msec,
       count(*) FILTER (feed = 'ad' AND event_name = 'ad_impression') AS ad_impression_count,
       ifnull(sum(revenue_usd::DECIMAL(28, 8)) FILTER (event_name = 'ad_revenue'), 0)::DOUBLE AS ad_revenue_usd,
       count(*) FILTER (feed = 'store') AS iap_purchase_count,
       ifnull(sum(price_usd::DECIMAL(28, 8)), 0)::DOUBLE AS iap_revenue_usd
FROM numbered
GROUP BY ALL
