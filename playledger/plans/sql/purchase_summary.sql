SELECT count(*) AS purchases,
       ifnull(sum(price_usd::DECIMAL(28, 8)), 0)::DOUBLE AS revenue_usd,
       count(*) FILTER (payer_segment = 'whale') AS whale_purchases,
       ifnull(sum(price_usd::DECIMAL(28, 8)) FILTER (payer_segment = 'whale'), 0)::DOUBLE AS whale_revenue_usd,
       if(revenue_usd = 0, 0, 100 * whale_revenue_usd / revenue_usd) AS whale_share_pct
FROM iap_events
