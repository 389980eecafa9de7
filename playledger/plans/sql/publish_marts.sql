-- uses: exact_players, fct_retention_cohorts
SELECT table_name, table_date, count(*) AS row_count,
       sum(counted)::BIGINT AS control_count, sum(amount)::DOUBLE AS control_total
FROM (
    SELECT 'fct_revenue_daily' AS table_name, event_date AS table_date,
           gameplay_event_count AS counted, total_revenue_usd AS amount
    FROM exact_fact
    UNION ALL SELECT 'dim_players', first_seen_date, days_active, ltv_usd FROM exact_players
    UNION ALL SELECT 'fct_retention_cohorts', cohort_date, retained_users, cohort_size FROM fct_retention_cohorts
)
GROUP BY ALL
