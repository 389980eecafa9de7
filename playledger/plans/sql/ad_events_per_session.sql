-- uses: user_day_sessions
SELECT *, ad_event_count / greatest(sessions, 1) AS events_per_session,
       impressions / greatest(sessions, 1) AS impressions_per_session
FROM (
    SELECT (SELECT count(*) FROM user_day_sessions) AS sessions,
           count(*) AS ad_event_count,
           count(*) FILTER (event_name = 'ad_impression') AS impressions
    FROM ad_events
)
