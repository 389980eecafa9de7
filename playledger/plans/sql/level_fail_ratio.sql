-- uses: stage_gameplay
SELECT phase,
       count(DISTINCT (user_pseudo_id, event_date)) AS sessions,
       count(*) FILTER (event_name = 'level_start') AS level_starts,
       count(*) FILTER (event_name = 'level_fail') AS level_fails,
       level_fails / nullif(level_starts, 0) AS fail_ratio
FROM (
    SELECT *, if(rank() OVER (PARTITION BY user_pseudo_id ORDER BY event_date) = 1, 'first', 'later') AS phase
    FROM stage_gameplay
)
GROUP BY phase
