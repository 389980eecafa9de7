-- uses: player_ages
SELECT first_seen_date AS cohort_date, horizon_days,
       count(DISTINCT user_pseudo_id) AS cohort_size,
       count(DISTINCT user_pseudo_id) FILTER (is_paying_today) AS payers,
       sum(total_revenue_usd)::DOUBLE AS revenue_usd,
       revenue_usd / cohort_size AS avg_ltv_usd,
       payers / cohort_size AS conversion_rate
FROM (SELECT *, unnest([7, 30, 90, 365]) AS horizon_days FROM player_ages) JOIN aged_fact USING (user_pseudo_id)
WHERE horizon_days <= observed_age AND age <= horizon_days
GROUP BY first_seen_date, horizon_days
