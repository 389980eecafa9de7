-- uses: tiered_ads
SELECT card.ad_unit,
       count(*) FILTER (event_name = 'ad_request') AS requests,
       count(*) FILTER (event_name = 'ad_impression') AS impressions,
       impressions / nullif(requests, 0) AS fill_rate,
       card.fill_rate AS card_fill_rate,
       median(a.ecpm_usd) FILTER (event_name = 'ad_impression') AS median_ecpm_usd,
       card.ecpm_usd AS card_ecpm_usd,
       ifnull(sum(revenue_usd::DECIMAL(28, 8)) FILTER (event_name = 'ad_revenue'), 0)::DOUBLE AS revenue_usd,
       requests * card.fill_rate * card.ecpm_usd / 1000 AS planned_revenue_usd
FROM ad_rate_card card LEFT JOIN tiered_ads a USING (placement, tier)
GROUP BY card.ad_unit, card.fill_rate, card.ecpm_usd
