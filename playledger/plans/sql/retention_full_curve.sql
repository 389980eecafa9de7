-- uses: observed_days
SELECT day_offset,
       count(*) AS cohort_size_total,
       count(*) FILTER (retained) AS retained_total,
       round(10000 * retained_total / cohort_size_total) / 10000 AS weighted_retention
FROM observed_days
GROUP BY day_offset
