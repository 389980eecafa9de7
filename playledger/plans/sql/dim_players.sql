-- uses: exact_players
SELECT * REPLACE (
    total_ad_revenue_usd::DOUBLE AS total_ad_revenue_usd,
    total_iap_revenue_usd::DOUBLE AS total_iap_revenue_usd,
    ltv_usd::DOUBLE AS ltv_usd
)
FROM exact_players
