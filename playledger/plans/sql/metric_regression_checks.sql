-- uses: arpdau_overall, payer_kpis, retention_full_curve, ltv_by_segment, top_country_revenue, revenue_concentration
SELECT check_name, observed::DOUBLE AS observed, low::DOUBLE AS low, high::DOUBLE AS high,
       ifnull(observed BETWEEN low AND high, false) AS passed
FROM (VALUES
    ('arpdau', (SELECT arpdau_usd FROM arpdau_overall), 0.2746, 0.2766),
    ('conversion', (SELECT conversion_rate FROM payer_kpis), 0.0277, 0.0297),
    ('whale_share', (SELECT whale_share FROM payer_kpis), 0.674, 0.694),
    ('d7_retention', (SELECT retained_total / cohort_size_total FROM retention_full_curve WHERE day_offset = 7),
     0.0675, 0.0775),
    ('arpdau_days', (SELECT count(*) FROM arpdau_by_day), 60, 70),
    ('segment_rows', (SELECT count(*) FROM ltv_by_segment), 4, 4),
    ('country_rows', (SELECT count(*) FROM top_country_revenue), 5, 5),
    ('bucket_rows', (SELECT count(*) FROM revenue_concentration), 5, 5),
    ('curve_rows', (SELECT count(*) FROM retention_full_curve), 31, 31),
    ('missing_segments',
     (SELECT 4 - count(*) FROM ltv_by_segment WHERE payer_segment IN ('whale', 'dolphin', 'minnow', 'non_payer')), 0, 0)
) AS pinned (check_name, observed, low, high)
