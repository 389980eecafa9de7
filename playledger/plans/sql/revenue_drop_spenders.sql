-- uses: exact_players, refunded_payments
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date) + 1, max(event_date) FILTER (is_active_today), INTERVAL 1 DAY))::DATE
           AS today
    FROM exact_fact
), moves AS (
    SELECT today, user_pseudo_id,
           ifnull(sum(iap_revenue_usd) FILTER (event_date < today), 0) AS spent_before,
           ifnull(sum(iap_revenue_usd) FILTER (event_date = today), 0) AS spent,
           ifnull(sum(gameplay_event_count) FILTER (event_date < today), 0)::BIGINT AS prior_events,
           ifnull(sum(gameplay_event_count) FILTER (event_date = today), 0)::BIGINT AS current_events,
           sum(sum(if(event_date < today, total_revenue_usd, -total_revenue_usd))) OVER (PARTITION BY today) AS day_drop
    FROM calendar JOIN exact_fact ON event_date BETWEEN today - 1 AND today
    GROUP BY today, user_pseudo_id
)
SELECT today AS event_date, user_pseudo_id, payer_segment,
       spent_before::DOUBLE AS prior_usd, spent::DOUBLE AS current_usd,
       (spent_before - spent)::DOUBLE AS drop_usd, day_drop::DOUBLE AS day_drop_usd,
       drop_usd / day_drop_usd AS share_of_drop,
       rank() OVER (PARTITION BY today ORDER BY spent_before - spent DESC) AS drop_rank,
       prior_events, current_events,
       EXISTS (FROM stage_gameplay g WHERE g.user_pseudo_id = m.user_pseudo_id AND event_name = 'app_remove'
               AND g.event_date BETWEEN today - 1 AND today) AS uninstalled,
       EXISTS (FROM refunded_payments r WHERE r.user_pseudo_id = m.user_pseudo_id AND refund > 0
               AND r.event_date = today - 1) AS refunded
FROM moves m JOIN exact_players USING (user_pseudo_id)
WHERE day_drop > 0 AND spent < spent_before
