-- uses: booked_purchases
SELECT user_pseudo_id, spend::DOUBLE AS spend_usd,
       CASE WHEN spend >= whale THEN 'whale' WHEN spend >= dolphin THEN 'dolphin' ELSE 'minnow' END AS segment,
       supplied_segment, whale::DOUBLE AS whale_cutoff_usd, dolphin::DOUBLE AS dolphin_cutoff_usd
FROM (
    SELECT user_pseudo_id, sum(paid) AS spend, min(payer_segment) AS supplied_segment,
           (quantile_cont(sum(paid)::DOUBLE, 0.9) OVER ())::DECIMAL(28, 9) AS whale,
           (quantile_cont(sum(paid)::DOUBLE, 0.6) OVER ())::DECIMAL(28, 9) AS dolphin
    FROM booked_purchases GROUP BY user_pseudo_id
)
