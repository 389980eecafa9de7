-- uses: exact_fact
WITH devices AS (
    SELECT user_pseudo_id,
           first(device_os ORDER BY event_timestamp_us, device_os) FILTER (device_os IS NOT NULL) AS os,
           first(device_category ORDER BY event_timestamp_us, device_category)
               FILTER (device_category IS NOT NULL) AS category
    FROM stage_gameplay GROUP BY ALL
), placed AS (
    SELECT *, ifnull(os, 'unknown') AS device_os, ifnull(category, 'unknown') AS device_category
    FROM exact_fact LEFT JOIN devices USING (user_pseudo_id)
), cells AS (
    SELECT event_date, device_os, device_category,
           count(*) FILTER (is_active_today) AS active_users, active_users / dau AS user_share,
           ifnull(sum(p.ad_revenue_usd), 0)::DOUBLE AS ad_revenue_usd,
           ifnull(sum(p.iap_revenue_usd), 0)::DOUBLE AS iap_revenue_usd,
           ifnull(sum(total_revenue_usd), 0)::DOUBLE / nullif(active_users, 0) AS arpdau_usd,
           ifnull(sum(total_revenue_usd), 0)::DOUBLE / dau AS part
    FROM (SELECT event_date, count(*) AS dau FROM placed WHERE is_active_today GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT device_os, device_category FROM placed)
    LEFT JOIN placed p USING (event_date, device_os, device_category)
    GROUP BY event_date, device_os, device_category, dau
)
SELECT n.* EXCLUDE (part),
       if(n.arpdau_usd + o.arpdau_usd IS NULL, n.part - o.part, (n.user_share - o.user_share) * o.arpdau_usd)
           AS mix_effect_usd,
       if(o.part IS NULL, NULL, ifnull((n.arpdau_usd - o.arpdau_usd) * n.user_share, 0)) AS rate_effect_usd
FROM cells n LEFT JOIN cells o
  ON (o.event_date + 1, o.device_os, o.device_category) = (n.event_date, n.device_os, n.device_category)
