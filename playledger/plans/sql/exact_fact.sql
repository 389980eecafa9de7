-- uses: stage_gameplay, stage_ads, booked_purchases
WITH played AS (
    SELECT event_date, user_pseudo_id, min(country) AS country, count(*) AS events
    FROM stage_gameplay GROUP BY ALL
), watched AS (
    SELECT event_date, user_pseudo_id,
           count(*) FILTER (event_name = 'ad_request') AS requests,
           count(*) FILTER (event_name = 'ad_impression') AS impressions,
           sum(revenue_usd::DECIMAL(28, 8)) FILTER (event_name = 'ad_revenue') AS earned
    FROM stage_ads WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
), bought AS (
    SELECT event_date, user_pseudo_id, count(*) AS purchases, sum(paid) AS paid
    FROM booked_purchases GROUP BY ALL
)
SELECT event_date, user_pseudo_id,
       ifnull(country, 'unknown') AS country,
       ifnull(events, 0) AS gameplay_event_count,
       ifnull(requests, 0) AS ad_request_count,
       ifnull(impressions, 0) AS ad_impression_count,
       ifnull(earned, 0) AS ad_revenue_usd,
       ifnull(purchases, 0) AS iap_purchase_count,
       ifnull(paid, 0) AS iap_revenue_usd,
       ad_revenue_usd + iap_revenue_usd AS total_revenue_usd,
       events IS NOT NULL AS is_active_today,
       purchases IS NOT NULL AS is_paying_today
FROM played NATURAL FULL JOIN watched NATURAL FULL JOIN bought
