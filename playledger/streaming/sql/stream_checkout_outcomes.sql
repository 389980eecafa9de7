-- uses: gameplay_details
SELECT a.user_pseudo_id, a.event_timestamp_us AS attempt_us, a.product_id,
       min(p.event_timestamp_us) AS purchase_us, count(p.event_timestamp_us) > 0 AS completed
FROM gameplay_details a
LEFT JOIN iap_events p ON p.user_pseudo_id = a.user_pseudo_id AND p.product_id = a.product_id
    AND p.event_timestamp_us - a.event_timestamp_us BETWEEN 1 AND 60000000
WHERE a.event_name = 'iap_attempt' AND a.product_id IS NOT NULL
GROUP BY ALL
