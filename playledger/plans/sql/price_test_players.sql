-- uses: observed_days, assign_variant
SELECT p.user_pseudo_id, variant, first_seen_date, retained,
       ifnull(sum(paid), 0) AS revenue,
       count(*) FILTER (product_id = 'starter_bundle') > 0 AS bought_starter,
       ifnull(sum(paid) FILTER (product_id = 'starter_bundle'), 0) AS starter_revenue,
       count(*) FILTER (product_id IN ('coins_xl_pack', 'mega_pack')) AS neighbours
FROM observed_days p
JOIN assign_variant v USING (user_pseudo_id)
LEFT JOIN booked_purchases b ON b.user_pseudo_id = p.user_pseudo_id AND event_date - first_seen_date BETWEEN 0 AND 6
WHERE day_offset = 7 AND experiment = 'starter_price'
GROUP BY ALL
