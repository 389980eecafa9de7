-- uses: observed_days
SELECT first_seen_date AS cohort_date, day_offset,
       count(*) AS cohort_size,
       count(*) FILTER (list_max(active_ages) >= day_offset) AS surviving_users,
       surviving_users / cohort_size AS rolling_rate
FROM observed_days
GROUP BY first_seen_date, day_offset
