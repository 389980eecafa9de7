-- uses: product_performance, observed_days
WITH rates AS (
    SELECT 'starter_plus_' || lift AS scenario, p1, p1 * (1 + lift / 100) AS p2
    FROM (SELECT unnest([50, 75, 100]) AS lift,
                 (SELECT conversion_rate FROM product_performance WHERE product_id = 'starter_bundle') AS p1)
    UNION ALL
    SELECT 'day1_push', avg(retained::INT), avg(retained::INT) + 0.046 FROM observed_days WHERE day_offset = 1
)
SELECT *, 2 * users_per_arm / installs_per_day AS days_to_read
FROM (
    SELECT scenario, p1 AS baseline, p2 AS target,
           if(p2 <= 1, ceil(round(7.84 * (p1 * (1 - p1) + p2 * (1 - p2)) / nullif((p2 - p1) ^ 2, 0), 6)), NULL)::BIGINT
               AS users_per_arm,
           (SELECT count(*) / (max(first_seen_date) - min(first_seen_date) + 1) FROM exact_players)
               AS installs_per_day
    FROM rates
)
