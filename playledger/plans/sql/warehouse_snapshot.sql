-- uses: fct_retention_cohorts
SELECT table_name, row_count, ifnull(control_total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'ad_events' AS table_name, count(*) AS row_count, sum(revenue_usd::DECIMAL(28, 8)) AS control_total
    FROM ad_events
    UNION ALL SELECT 'iap_events', count(*), sum(price_usd::DECIMAL(28, 8)) FROM iap_events
    UNION ALL SELECT 'fct_revenue_daily', count(*), sum(total_revenue_usd) FROM exact_fact
    UNION ALL SELECT 'dim_players', count(*), sum(ltv_usd) FROM exact_players
    UNION ALL SELECT 'fct_retention_cohorts', count(*), sum(retained_users)::BIGINT FROM fct_retention_cohorts
)
