-- uses: arpdau_by_day
SELECT count(*) FILTER (dau > 0) AS days,
       ifnull(sum(dau), 0)::BIGINT AS active_user_days,
       ifnull(sum(d.total_revenue_usd::DECIMAL(28, 8)), 0)::DOUBLE AS total_revenue_usd,
       sum(d.total_revenue_usd) / nullif(sum(dau), 0) AS arpdau_usd,
       avg(d.arpdau_usd) AS mean_daily_arpdau_usd
FROM arpdau_by_day d
