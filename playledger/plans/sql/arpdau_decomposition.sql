-- uses: exact_players, arpdau_by_day
WITH members AS (
    SELECT user_pseudo_id, unnest(['payer_segment', 'country']) AS dimension,
           unnest([payer_segment, country]) AS dimension_value
    FROM exact_players
), parts AS (
    SELECT event_date, dimension, dimension_value,
           count(*) FILTER (is_active_today) AS active_users,
           ifnull(sum(ad_revenue_usd), 0)::DOUBLE / dau AS ad_part_usd,
           ifnull(sum(iap_revenue_usd), 0)::DOUBLE / dau AS iap_part_usd
    FROM (SELECT *, unnest((SELECT list(event_date) FROM arpdau_by_day WHERE dau > 0)) AS event_date FROM members)
    JOIN arpdau_by_day USING (event_date)
    LEFT JOIN exact_fact USING (event_date, user_pseudo_id)
    GROUP BY event_date, dimension, dimension_value, dau
)
SELECT today.*, today.ad_part_usd - yesterday.ad_part_usd AS ad_change_usd,
       today.iap_part_usd - yesterday.iap_part_usd AS iap_change_usd
FROM parts today
LEFT JOIN (SELECT * REPLACE (event_date + 1 AS event_date) FROM parts) yesterday
    USING (event_date, dimension, dimension_value)
