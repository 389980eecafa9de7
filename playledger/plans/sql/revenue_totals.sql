-- uses: exact_fact
SELECT event_date,
       grouping(event_date) = 1 AS is_total,
       ifnull(sum(f.ad_revenue_usd), 0)::DOUBLE AS ad_revenue_usd,
       ifnull(sum(f.iap_revenue_usd), 0)::DOUBLE AS iap_revenue_usd,
       ifnull(sum(f.total_revenue_usd), 0)::DOUBLE AS total_revenue_usd,
       sum(f.iap_revenue_usd) / nullif(sum(f.total_revenue_usd), 0) AS iap_share
FROM exact_fact f
GROUP BY ROLLUP (event_date)
