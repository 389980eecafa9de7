-- uses: retention_full_curve
SELECT day_offset::BIGINT AS day_offset,
       retained_total / cohort_size_total AS retention_rate,
       benchmark,
       100 * (retention_rate - benchmark) AS gap_points
FROM (VALUES (0, 1e0), (1, 0.30), (7, 0.10), (14, 0.06), (30, 0.04)) AS genre (day_offset, benchmark)
LEFT JOIN retention_full_curve USING (day_offset)
