SELECT country,
       count(*) FILTER (event_name = 'ad_request') AS requests,
       count(*) FILTER (event_name = 'ad_impression') AS impressions,
       round(10000 * impressions / requests) / 10000 AS fill_rate
FROM ad_events
GROUP BY country
HAVING requests >= 1000
