-- uses: price_test_players
SELECT variant,
       count(*) AS users,
       sum(revenue)::DOUBLE / users AS revenue_per_user,
       stddev_samp(revenue) / sqrt(users) AS revenue_stderr,
       count(*) FILTER (bought_starter) AS starter_buyers,
       starter_buyers / users AS starter_conversion,
       sum(starter_revenue)::DOUBLE AS starter_revenue_usd,
       sum(neighbours)::BIGINT AS neighbour_purchases,
       avg(retained::INT) AS d7_retention
FROM price_test_players
GROUP BY variant
