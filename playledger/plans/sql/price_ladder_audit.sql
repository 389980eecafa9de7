SELECT paid.*, ladder.product_id AS ladder_product_id, ladder.product_category AS ladder_category,
       CASE WHEN price_cents IS NULL THEN 'no_price'
            WHEN ladder.product_id IS NULL THEN 'off_ladder'
            WHEN ladder.product_id = paid.product_id THEN 'ok'
            ELSE 'other_product' END AS status
FROM (
    SELECT product_id, round(price_usd::DECIMAL(28, 8) * 100)::BIGINT AS price_cents, count(*) AS purchases
    FROM iap_events GROUP BY ALL
) paid
LEFT JOIN price_ladder ladder ON price_cents = round(ladder.price_usd * 100)
