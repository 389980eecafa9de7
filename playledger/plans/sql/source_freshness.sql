WITH times AS (
    SELECT 'game_events' AS table_name, event_timestamp AS us FROM game_events
    UNION ALL SELECT 'ad_events', event_timestamp_us FROM ad_events
    UNION ALL SELECT 'iap_events', event_timestamp_us FROM iap_events
), ages AS (
    SELECT *, epoch_us(TIMESTAMP '2018-10-04 06:00:00') - us AS age_us, us IS NULL AS untimed FROM times
)
SELECT table_name,
       max(us) FILTER (age_us >= 0) AS newest_us,
       min(age_us) FILTER (age_us >= 0) // 1000000 AS age_seconds,
       count(*) FILTER (age_us < 0) AS future_rows,
       count(*) FILTER (untimed) AS untimed_rows,
       ifnull(age_seconds <= 86400, false) AS is_fresh
FROM (SELECT unnest(['game_events', 'ad_events', 'iap_events']) AS table_name) LEFT JOIN ages USING (table_name)
GROUP BY table_name
