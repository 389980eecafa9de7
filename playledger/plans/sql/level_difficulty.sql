-- uses: gameplay_details
WITH players AS (
    SELECT user_pseudo_id,
           max(level) FILTER (event_name = 'level_start') AS furthest,
           max(max(event_date)) OVER () - max(event_date) AS days_away
    FROM gameplay_details GROUP BY user_pseudo_id
)
SELECT level,
       count(*) FILTER (event_name = 'level_start') AS starts,
       count(*) FILTER (event_name = 'level_complete') AS completes,
       count(*) FILTER (event_name = 'level_fail') AS fails,
       fails / nullif(starts, 0) AS fail_ratio,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'level_start') AS players,
       count(DISTINCT user_pseudo_id) FILTER (level = furthest AND days_away >= 7) AS lost_players
FROM gameplay_details JOIN players USING (user_pseudo_id)
WHERE event_name IN ('level_start', 'level_complete', 'level_fail') AND level IS NOT NULL
GROUP BY level
