-- uses: exact_players
SELECT payer_segment,
       count(*) AS users,
       sum(total_iap_revenue_usd)::DECIMAL(28, 2)::DOUBLE AS total_iap,
       round((100 * sum(ltv_usd))::DOUBLE / users) / 100 AS avg_ltv
FROM exact_players
GROUP BY payer_segment
