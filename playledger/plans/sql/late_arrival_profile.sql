SELECT table_name,
       (load_date - make_timestamp(us)::DATE)::INT AS delay_days,
       count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_days) / sum(row_count) OVER (PARTITION BY table_name)
           AS loaded_share
FROM (
    SELECT 'game_events' AS table_name, event_timestamp AS us, load_date FROM game_events
    UNION ALL SELECT 'ad_events', event_timestamp_us, load_date FROM ad_events
    UNION ALL SELECT 'iap_events', event_timestamp_us, load_date FROM iap_events
)
WHERE us IS NOT NULL
GROUP BY table_name, delay_days
