-- uses: observed_days
WITH players AS (
    SELECT retained AS returned_day1,
           (SELECT count(*) FROM stage_gameplay g
            WHERE g.user_pseudo_id = p.user_pseudo_id AND event_date = first_seen_date
              AND event_name = 'level_complete') AS levels_completed
    FROM observed_days p WHERE day_offset = 1
), sides AS (
    SELECT returned_day1, count(*) AS size, avg(levels_completed) AS group_mean_levels FROM players GROUP BY ALL
)
SELECT returned_day1, levels_completed, count(*) AS players, count(*) / size AS share_of_group, group_mean_levels
FROM players JOIN sides USING (returned_day1)
GROUP BY returned_day1, levels_completed, size, group_mean_levels
