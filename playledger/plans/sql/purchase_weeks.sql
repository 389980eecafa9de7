-- uses: booked_purchases
SELECT unnest(generate_series(date_trunc('week', min(event_date)), max(event_date), INTERVAL 7 DAYS))::DATE
           AS week_start
FROM booked_purchases
