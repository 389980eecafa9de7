-- uses: exact_fact
SELECT * REPLACE (
    ad_revenue_usd::DOUBLE AS ad_revenue_usd,
    iap_revenue_usd::DOUBLE AS iap_revenue_usd,
    total_revenue_usd::DOUBLE AS total_revenue_usd
)
FROM exact_fact
