-- uses: exact_fact
WITH days AS (
    SELECT event_date, count(*) FILTER (is_active_today) AS dau, sum(ad_revenue_usd)::DOUBLE AS ads,
           sum(iap_revenue_usd)::DOUBLE AS purchases, sum(total_revenue_usd)::DOUBLE / nullif(dau, 0) AS arpdau,
           sum(ad_impression_count) / nullif(sum(ad_request_count), 0) AS fill
    FROM exact_fact GROUP BY event_date
), series AS (
    SELECT event_date, unnest(['dau', 'ad_revenue', 'iap_revenue', 'arpdau', 'fill_rate']) AS metric,
           unnest([dau, ads, purchases, arpdau, fill]) AS value
    FROM days
)
SELECT today.*,
       count(past.value) AS baseline_days,
       if(baseline_days >= 7, median(past.value), NULL) AS baseline,
       ifnull(baseline > 0 AND today.value NOT BETWEEN baseline / 2 AND baseline * 2, false) AS is_anomaly
FROM series today
LEFT JOIN series past ON past.metric = today.metric AND today.event_date - past.event_date BETWEEN 1 AND 30
GROUP BY today.event_date, today.metric, today.value
