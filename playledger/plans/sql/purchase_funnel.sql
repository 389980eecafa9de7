-- uses: event_timeline
WITH started AS (
    SELECT user_pseudo_id, min(event_timestamp_us) AS us FROM event_timeline
    WHERE event_name = 'session_start' GROUP BY ALL
), completed AS (
    SELECT user_pseudo_id, min(event_timestamp_us) AS us FROM event_timeline JOIN started USING (user_pseudo_id)
    WHERE event_name = 'level_complete' AND event_timestamp_us > started.us GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_pseudo_id FROM event_timeline JOIN completed USING (user_pseudo_id)
    WHERE event_name = 'iap_purchase' AND event_timestamp_us > completed.us
)
SELECT *, users / nullif(lag(users) OVER (ORDER BY step), 0) AS share_of_previous,
       users / nullif(first(users) OVER (ORDER BY step), 0) AS share_of_first
FROM (
    SELECT 1 AS step, 'session_start' AS event_name, count(*) AS users FROM started
    UNION ALL SELECT 2, 'level_complete', count(*) FROM completed
    UNION ALL SELECT 3, 'iap_purchase', count(*) FROM bought
)
