-- uses: observed_days
SELECT first_seen_date AS cohort_date, day_offset,
       count(*) AS cohort_size,
       count(*) FILTER (retained) AS retained_users,
       avg(retained::INT) AS retention_rate
FROM observed_days
GROUP BY ALL
