-- uses: exact_players
SELECT f.*, f.event_date - p.first_seen_date AS age
FROM exact_fact f JOIN exact_players p USING (user_pseudo_id)
