-- uses: exact_fact
SELECT user_pseudo_id,
       ifnull((SELECT min(g.country) FROM stage_gameplay g WHERE g.user_pseudo_id = f.user_pseudo_id),
              'unknown') AS country,
       first(event_date ORDER BY event_date) AS first_seen_date,
       last(event_date ORDER BY event_date) AS last_seen_date,
       count(*) FILTER (is_active_today) AS days_active,
       sum(f.ad_revenue_usd) AS total_ad_revenue_usd,
       sum(f.iap_revenue_usd) AS total_iap_revenue_usd,
       total_ad_revenue_usd + total_iap_revenue_usd AS ltv_usd,
       sum(iap_purchase_count)::BIGINT AS total_iap_purchases,
       min(event_date) FILTER (is_paying_today) AS first_purchase_date,
       bool_or(is_paying_today) AS is_payer,
       ifnull((SELECT min(i.payer_segment) FROM iap_events i WHERE i.user_pseudo_id = f.user_pseudo_id),
              'non_payer') AS payer_segment
FROM exact_fact f
GROUP BY user_pseudo_id
