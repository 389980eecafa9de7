WITH hours AS (
    SELECT date_trunc('hour', make_timestamp(event_timestamp_us)) AS hour_start, country,
           count(*) AS purchases, count(DISTINCT user_pseudo_id) AS buyers,
           sum(price_usd::DECIMAL(28, 8)) AS revenue
    FROM iap_events WHERE event_timestamp_us IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (hour_start + INTERVAL 168 HOURS AS hour_start) FROM hours
    WHERE hours.hour_start + INTERVAL 168 HOURS <= (SELECT max(hour_start) FROM hours)
)
SELECT ifnull(h.hour_start, e.hour_start) AS hour_start, ifnull(h.country, e.country) AS country,
       ifnull(h.purchases, 0) AS purchases, ifnull(h.buyers, 0) AS buyers,
       ifnull(h.revenue, 0)::DOUBLE AS revenue_usd,
       ifnull(e.purchases, 0) AS prior_purchases, ifnull(e.buyers, 0) AS prior_buyers
FROM hours h FULL JOIN earlier e ON h.hour_start = e.hour_start AND h.country IS NOT DISTINCT FROM e.country
