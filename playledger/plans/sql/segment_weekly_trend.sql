-- uses: exact_players, purchase_weeks
WITH paying AS (
    SELECT f.*, payer_segment, date_trunc('week', event_date)::DATE AS week_start
    FROM exact_fact f JOIN exact_players USING (user_pseudo_id) WHERE is_paying_today
), cells AS (
    SELECT week_start, payer_segment,
           count(DISTINCT user_pseudo_id) AS buyers,
           ifnull(sum(iap_purchase_count), 0)::BIGINT AS purchases,
           ifnull(sum(iap_revenue_usd), 0)::DOUBLE AS revenue_usd,
           revenue_usd / nullif(sum(sum(iap_revenue_usd)) OVER (PARTITION BY week_start), 0) AS revenue_share
    FROM (SELECT week_start, unnest((SELECT list(DISTINCT payer_segment) FROM paying)) AS payer_segment
          FROM purchase_weeks)
    LEFT JOIN paying USING (week_start, payer_segment)
    GROUP BY week_start, payer_segment
)
SELECT *, lag(buyers) OVER weeks AS prior_buyers, lag(purchases) OVER weeks AS prior_purchases,
       lag(revenue_share) OVER weeks AS prior_share
FROM cells
WINDOW weeks AS (PARTITION BY payer_segment ORDER BY week_start)
