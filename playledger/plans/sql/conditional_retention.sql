-- uses: player_ages
SELECT from_day, to_day,
       count(*) FILTER (from_day IN active_ages AND observed_age >= to_day) AS base_users,
       count(*) FILTER (from_day IN active_ages AND to_day IN active_ages) AS returned_users,
       returned_users / nullif(base_users, 0) AS conditional_rate,
       avg((to_day IN active_ages)::INT) FILTER (observed_age >= to_day)
           / nullif(avg((from_day IN active_ages)::INT), 0) AS retention_ratio
FROM (VALUES (1, 7), (7, 30)) AS steps (from_day, to_day) LEFT JOIN player_ages ON observed_age >= from_day
GROUP BY from_day, to_day
