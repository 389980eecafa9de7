-- uses: exact_fact
SELECT *, total_revenue_usd / nullif(dau, 0) AS arpdau_usd
FROM (
    SELECT event_date, count(*) FILTER (is_active_today) AS dau, sum(total_revenue_usd)::DOUBLE AS total_revenue_usd
    FROM exact_fact GROUP BY ALL
)
