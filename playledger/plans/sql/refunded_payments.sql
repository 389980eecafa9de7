-- uses: booked_purchases
WITH cases AS (
    FROM iap_refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY revision DESC) = 1
), payments AS (
    SELECT user_pseudo_id, min(event_date) AS event_date, sum(paid) AS gross,
           (SELECT ifnull(sum(amount_usd::DECIMAL(28, 8)), 0) FROM cases c
            WHERE status = 'approved' AND c.user_pseudo_id = p.user_pseudo_id
              AND purchase_timestamp_us = p.event_timestamp_us) AS claimed
    FROM booked_purchases p WHERE event_timestamp_us IS NOT NULL GROUP BY user_pseudo_id, event_timestamp_us
)
SELECT *, greatest(least(claimed, gross), 0) AS refund FROM payments
