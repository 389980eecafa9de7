-- uses: aged_fact
SELECT p.*,
       (SELECT max(event_date) FROM exact_fact WHERE is_active_today) - first_seen_date AS observed_age,
       ifnull((SELECT list(age) FROM aged_fact f WHERE f.user_pseudo_id = p.user_pseudo_id AND is_active_today),
              []) AS active_ages
FROM exact_players p
