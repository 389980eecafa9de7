-- uses: ltv_percent_rank
WITH bands (bucket, starts_at) AS (
    VALUES ('01_top_1pct', 0e0), ('02_top_5pct', 0.01), ('03_top_10pct', 0.05), ('04_top_50pct', 0.10),
           ('05_bottom_50pct', 0.50)
), totals AS (
    SELECT bucket, count(*) AS users, sum(ltv_usd::DECIMAL(28, 8)) AS revenue
    FROM ltv_percent_rank ASOF JOIN bands ON pct_rank >= starts_at
    GROUP BY ALL
)
SELECT bucket, users,
       round(revenue, 2)::DOUBLE AS revenue_usd,
       round((10000 * revenue)::DOUBLE / nullif(sum(revenue) OVER (), 0)) / 100 AS pct_total,
       round((100 * revenue)::DOUBLE / users) / 100 AS avg_ltv
FROM totals
