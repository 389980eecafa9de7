-- uses: gameplay_details
WITH opened AS (
    SELECT user_pseudo_id, min(event_timestamp_us) AS us FROM gameplay_details
    WHERE event_name = 'store_open' GROUP BY ALL
), viewed AS (
    SELECT user_pseudo_id, product_id, min(event_timestamp_us) AS us
    FROM gameplay_details JOIN opened USING (user_pseudo_id)
    WHERE event_name = 'bundle_view' AND event_timestamp_us > opened.us GROUP BY ALL
), attempted AS (
    SELECT user_pseudo_id, product_id, min(event_timestamp_us) AS us
    FROM gameplay_details JOIN viewed USING (user_pseudo_id, product_id)
    WHERE event_name = 'iap_attempt' AND event_timestamp_us > viewed.us GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_pseudo_id, product_id FROM iap_events JOIN attempted USING (user_pseudo_id, product_id)
    WHERE event_timestamp_us > attempted.us
), products AS (
    SELECT product_id, [
        (SELECT count(*) FROM opened),
        (SELECT count(*) FROM viewed WHERE product_id = ladder.product_id),
        (SELECT count(*) FROM attempted WHERE product_id = ladder.product_id),
        (SELECT count(*) FROM bought WHERE product_id = ladder.product_id)
    ] AS reached
    FROM price_ladder ladder
)
SELECT *, users / nullif(lag(users) OVER (PARTITION BY product_id ORDER BY step), 0) AS share_of_previous
FROM (
    SELECT product_id, unnest([1, 2, 3, 4]) AS step,
           unnest(['store_open', 'bundle_view', 'iap_attempt', 'iap_purchase']) AS event_name,
           unnest(reached) AS users
    FROM products
)
