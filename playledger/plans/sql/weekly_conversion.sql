-- uses: exact_players
WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(event_date)), max(event_date), INTERVAL 7 DAY))::DATE AS monday
    FROM exact_fact
), actives AS (
    SELECT date_trunc('week', event_date)::DATE AS played_in, bool_or(is_paying_today) AS bought
    FROM exact_fact GROUP BY played_in, user_pseudo_id HAVING bool_or(is_active_today)
), counts AS (
    SELECT monday AS week_start,
           (SELECT count(*) FROM exact_players WHERE first_seen_date - monday BETWEEN 0 AND 6) AS new_players,
           (SELECT count(*) FROM exact_players WHERE first_purchase_date - monday BETWEEN 0 AND 6) AS new_payers,
           (SELECT count(*) FROM exact_players WHERE first_seen_date - monday <= 6) AS players,
           (SELECT count(*) FROM exact_players WHERE first_purchase_date - monday <= 6) AS payers,
           (SELECT count(*) FROM actives WHERE played_in = monday) AS active_users,
           (SELECT count(*) FROM actives WHERE played_in = monday AND bought) AS active_buyers
    FROM weeks
)
SELECT week_start, new_players, new_payers, players, payers, payers / nullif(players, 0) AS conversion_rate,
       active_users, active_buyers, active_buyers / nullif(active_users, 0) AS active_conversion_rate
FROM counts
