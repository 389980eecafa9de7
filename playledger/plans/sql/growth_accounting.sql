-- uses: stage_gameplay
WITH today AS (
    SELECT DISTINCT user_pseudo_id, event_date,
           event_date = min(event_date) OVER (PARTITION BY user_pseudo_id) AS is_new
    FROM stage_gameplay
), yesterday AS (
    SELECT user_pseudo_id, event_date + 1 AS event_date, true AS was_active FROM today
)
SELECT event_date,
       count(is_new) AS dau,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (NOT is_new AND was_active) AS continuing_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
       count(*) FILTER (is_new IS NULL) AS lapsed_users
FROM today FULL JOIN yesterday USING (user_pseudo_id, event_date)
WHERE event_date <= (SELECT max(event_date) FROM today)
GROUP BY event_date
