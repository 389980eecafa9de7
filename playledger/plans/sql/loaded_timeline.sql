-- uses: gameplay_details, dated_ads, dated_purchases
SELECT user_pseudo_id, event_timestamp_us, event_name, country, placement, revenue_usd, product_id, payer_segment,
       load_date
FROM (
    SELECT * EXCLUDE (product_id) FROM gameplay_details
    WHERE event_name IN ('session_start', 'first_open', 'level_start', 'level_complete', 'level_fail')
    UNION ALL BY NAME
    SELECT * FROM dated_ads WHERE event_name = 'ad_impression'
    UNION ALL BY NAME
    SELECT * REPLACE ('iap_purchase' AS event_name), price_usd AS revenue_usd FROM dated_purchases
)
WHERE user_pseudo_id IS NOT NULL AND event_timestamp_us IS NOT NULL
