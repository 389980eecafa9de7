WITH steps AS (
    SELECT user_pseudo_id, lag(product_id) OVER history AS from_product, product_id AS to_product,
           event_timestamp_us - lag(event_timestamp_us) OVER history AS gap_us
    FROM (SELECT DISTINCT user_pseudo_id, event_timestamp_us, product_id FROM iap_events)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW history AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp_us, product_id)
)
SELECT from_product, to_product, count(*) AS transitions, count(DISTINCT user_pseudo_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS share,
       median(gap_us) / 1e6 AS median_gap_seconds
FROM steps
GROUP BY from_product, to_product
