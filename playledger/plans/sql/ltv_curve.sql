-- uses: player_ages
SELECT *, sum(revenue_per_player_usd) OVER (ORDER BY day_offset) AS ltv_usd
FROM (
    SELECT age::INT AS day_offset,
           count(*) AS players,
           ifnull(sum(total_revenue_usd), 0)::DOUBLE AS revenue_usd,
           revenue_usd / players AS revenue_per_player_usd
    FROM (SELECT user_pseudo_id, unnest(range(observed_age + 1)) AS age FROM player_ages)
    LEFT JOIN aged_fact USING (user_pseudo_id, age)
    GROUP BY age
)
