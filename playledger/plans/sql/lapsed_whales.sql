-- uses: exact_players
WITH whales AS (
    SELECT user_pseudo_id, total_iap_revenue_usd::DOUBLE AS total_iap_revenue_usd,
           max(event_date) AS last_purchase_date,
           ((SELECT max(event_date) FROM stage_gameplay) - max(event_date))::INT AS days_since_purchase
    FROM exact_players JOIN exact_fact USING (user_pseudo_id)
    WHERE payer_segment = 'whale' AND is_paying_today
    GROUP BY 1, 2
)
SELECT whales.*,
       max(event_date) AS last_active_date,
       count(DISTINCT event_date) FILTER (event_date > last_purchase_date) AS active_days_since,
       count(*) FILTER (event_name = 'app_remove' AND event_date >= last_purchase_date) > 0 AS uninstalled
FROM whales LEFT JOIN stage_gameplay USING (user_pseudo_id)
WHERE days_since_purchase >= 14
GROUP BY ALL
