-- uses: tiered_ads
SELECT date_trunc('hour', event_timestamp) - to_hours(back) AS window_start, tier,
       count(*) FILTER (event_name = 'ad_request') AS requests,
       count(*) FILTER (event_name = 'ad_impression') AS impressions,
       impressions / nullif(requests, 0) AS fill_rate,
       requests >= 20 AND 2 * impressions < requests AS alert
FROM (SELECT *, unnest(range(6)) AS back FROM tiered_ads)
WHERE event_timestamp IS NOT NULL AND event_name IN ('ad_request', 'ad_impression')
GROUP BY window_start, tier
