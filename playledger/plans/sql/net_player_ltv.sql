-- uses: exact_players, refunded_payments
WITH net AS (
    SELECT user_pseudo_id, payer_segment, ltv_usd AS ltv, count(*) FILTER (refund > 0) AS refund_count,
           ifnull(sum(refund), 0) AS refunded, total_iap_revenue_usd - refunded AS spend
    FROM exact_players LEFT JOIN refunded_payments USING (user_pseudo_id)
    GROUP BY user_pseudo_id, payer_segment, ltv_usd, total_iap_revenue_usd
)
SELECT user_pseudo_id, payer_segment, ltv::DOUBLE AS ltv_usd, refund_count AS refunded_payments,
       refunded::DOUBLE AS refunded_usd, spend::DOUBLE AS net_iap_usd, (ltv - refunded)::DOUBLE AS net_ltv_usd,
       CASE WHEN spend <= 0 THEN 'non_payer'
            WHEN spend >= (SELECT quantile_cont(spend::DOUBLE, 0.9)::DECIMAL(28, 9) FROM net WHERE spend > 0)
            THEN 'whale'
            WHEN spend >= (SELECT quantile_cont(spend::DOUBLE, 0.6)::DECIMAL(28, 9) FROM net WHERE spend > 0)
            THEN 'dolphin'
            ELSE 'minnow' END AS net_segment
FROM net
