-- uses: dated_purchases
WITH checked AS (
    SELECT *, CASE WHEN user_pseudo_id IS NULL THEN 'no_user'
                   WHEN event_timestamp_us IS NULL THEN 'no_timestamp'
                   WHEN price_usd IS NULL THEN 'no_price'
                   WHEN event_date IS NULL THEN 'bad_date'
                   WHEN price_usd NOT IN (SELECT price_usd FROM price_ladder) THEN 'off_ladder'
                   WHEN payer_segment NOT IN ('whale', 'dolphin', 'minnow') THEN 'bad_segment' END AS fault
    FROM dated_purchases
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY fault, user_pseudo_id, event_timestamp_us, date_text, product_id, price_usd
    ) AS copy
    FROM checked
)
SELECT date_text AS event_date, ifnull(fault, if(copy = 1, 'accepted', 'repeat')) AS outcome,
       count(*) AS row_count, ifnull(sum(price_usd::DECIMAL(28, 8)), 0)::DOUBLE AS revenue_usd
FROM numbered
GROUP BY ALL
