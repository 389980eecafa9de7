-- uses: player_ages
SELECT *, 1 - product(1 - first_purchases / waiting_players) OVER (ORDER BY day_offset) AS converted_share
FROM (
    SELECT age::INT AS day_offset, count(*) AS waiting_players, count(*) FILTER (age = bought_at) AS first_purchases
    FROM (SELECT first_purchase_date - first_seen_date AS bought_at, unnest(range(observed_age + 1)) AS age
          FROM player_ages)
    WHERE bought_at IS NULL OR age <= bought_at
    GROUP BY age
)
WHERE first_purchases > 0
