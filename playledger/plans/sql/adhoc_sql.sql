-- uses: exact_players
SELECT payer_segment,
       count(*) AS active_days,
       avg(gameplay_event_count) AS events_per_day,
       avg(ad_impression_count) AS impressions_per_day
FROM exact_fact JOIN exact_players USING (user_pseudo_id)
WHERE is_active_today
GROUP BY ALL
