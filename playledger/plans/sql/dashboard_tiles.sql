-- uses: retention_full_curve, revenue_totals
SELECT 'arpdau' AS tile, event_date::VARCHAR AS label, sum(total_revenue_usd)::DOUBLE / count(*) AS value,
       NULL::BIGINT AS users
FROM exact_fact WHERE is_active_today GROUP BY event_date
UNION ALL
SELECT 'retention', 'D' || day_offset, retained_total / cohort_size_total, NULL
FROM retention_full_curve WHERE day_offset IN (0, 1, 7, 14, 30)
UNION ALL
SELECT 'conversion', 'all', avg(is_payer::INT), NULL FROM exact_players
UNION ALL
SELECT 'cohort_revenue', first_seen_date::VARCHAR, sum(ltv_usd), NULL FROM exact_players GROUP BY first_seen_date
UNION ALL
SELECT 'segment_revenue', payer_segment, sum(ltv_usd), count(*) FROM exact_players GROUP BY payer_segment
UNION ALL
SELECT 'total_revenue', if(is_total, 'all', event_date::VARCHAR), total_revenue_usd, NULL FROM revenue_totals
