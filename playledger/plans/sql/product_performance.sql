-- uses: exact_players
SELECT product_id,
       count(*) AS purchases,
       count(DISTINCT user_pseudo_id) AS distinct_buyers,
       distinct_buyers / (SELECT nullif(count(*), 0) FROM exact_players) AS conversion_rate,
       ifnull(sum(price_usd::DECIMAL(28, 8)), 0)::DOUBLE AS revenue_usd,
       revenue_usd / nullif(distinct_buyers, 0) AS revenue_per_buyer
FROM iap_events
GROUP BY product_id
