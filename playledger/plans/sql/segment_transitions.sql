-- uses: purchase_weeks
WITH spends AS (
    SELECT week_start, user_pseudo_id, sum(paid) AS spend
    FROM purchase_weeks JOIN booked_purchases ON event_date <= week_start + 6
    GROUP BY ALL
), labelled AS (
    SELECT *, CASE WHEN spend >= (quantile_cont(spend::DOUBLE, 0.9) OVER payers)::DECIMAL(28, 9) THEN 'whale'
                   WHEN spend >= (quantile_cont(spend::DOUBLE, 0.6) OVER payers)::DECIMAL(28, 9) THEN 'dolphin'
                   ELSE 'minnow' END AS segment
    FROM spends
    WINDOW payers AS (PARTITION BY week_start)
)
SELECT this.week_start, ifnull(prior.segment, 'non_payer') AS from_segment, this.segment AS to_segment,
       count(*) AS users
FROM labelled this
LEFT JOIN labelled prior ON prior.user_pseudo_id = this.user_pseudo_id AND prior.week_start = this.week_start - 7
GROUP BY ALL
