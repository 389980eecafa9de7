-- uses: exact_players
WITH placed AS (
    SELECT *, percent_rank() OVER (ORDER BY ltv_usd DESC) AS place,
           CASE WHEN place < 0.01 THEN '01_top_1pct' WHEN place < 0.05 THEN '02_top_5pct'
                WHEN place < 0.10 THEN '03_top_10pct' WHEN place < 0.50 THEN '04_top_50pct'
                ELSE '05_bottom_50pct' END AS bucket,
           CASE WHEN NOT is_payer THEN 'ad_funded' WHEN payer_segment = 'whale' THEN 'whale'
                ELSE 'other_payer' END AS player_kind
    FROM exact_players
), cells AS (
    SELECT bucket, count(*) AS bucket_users, sum(ltv_usd) AS bucket_usd,
           unnest(['ad_funded', 'whale', 'other_payer']) AS player_kind
    FROM placed GROUP BY bucket
)
SELECT bucket, player_kind, count(ltv_usd) AS users, users / bucket_users AS user_share,
       ifnull(sum(total_ad_revenue_usd), 0)::DOUBLE AS ad_revenue_usd,
       ifnull(sum(total_iap_revenue_usd), 0)::DOUBLE AS iap_revenue_usd,
       ifnull(sum(ltv_usd), 0)::DOUBLE / nullif(bucket_usd, 0) AS revenue_share,
       median(ltv_usd::DOUBLE) AS median_ltv_usd, max(ltv_usd)::DOUBLE AS max_ltv_usd
FROM cells LEFT JOIN placed USING (bucket, player_kind)
GROUP BY bucket, player_kind, bucket_users, bucket_usd
