-- uses: stage_gameplay
SELECT user_pseudo_id,
       if(max(country) <> '', max(country), 'ZZ') AS country,
       min(event_timestamp_us) AS first_us,
       max(event_timestamp_us) AS last_us
FROM stage_gameplay
GROUP BY user_pseudo_id
HAVING count(DISTINCT event_timestamp_us) > 1
