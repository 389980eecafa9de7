-- uses: exact_players
SELECT country, count(*) AS users, sum(ltv_usd)::DECIMAL(28, 2)::DOUBLE AS total_revenue_usd
FROM exact_players
GROUP BY ALL
ORDER BY total_revenue_usd DESC, country
LIMIT 5
