-- uses: fct_revenue_daily, dim_players, fct_retention_cohorts
WITH filled AS (
    FROM (SELECT 'fct_revenue_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fct_revenue_daily)
    UNPIVOT (n FOR column_name IN (event_date, user_pseudo_id, total_revenue_usd, is_active_today, is_paying_today))
    UNION ALL BY NAME
    FROM (SELECT 'dim_players' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_players)
    UNPIVOT (n FOR column_name IN (user_pseudo_id, ltv_usd, is_payer, payer_segment))
    UNION ALL BY NAME
    FROM (SELECT 'fct_retention_cohorts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
          FROM fct_retention_cohorts)
    UNPIVOT (n FOR column_name IN (cohort_date, day_offset, cohort_size, retention_rate))
), tests AS (
    SELECT table_name, column_name, 'not_null' AS test_name, row_count, row_count - n AS failures FROM filled
    UNION ALL
    SELECT 'dim_players', 'user_pseudo_id', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY user_pseudo_id) AS copies FROM dim_players)
    UNION ALL
    SELECT 'dim_players', 'payer_segment', 'accepted_values', count(*),
           count(*) FILTER (payer_segment NOT IN ('whale', 'dolphin', 'minnow', 'non_payer'))
    FROM dim_players
)
SELECT *, failures = 0 AS passed FROM tests
