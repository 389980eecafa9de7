-- uses: stage_gameplay
SELECT user_pseudo_id, event_date,
       if(g.country <> '', g.country, 'ZZ') AS country,
       (('0x' || sha1(user_pseudo_id || '|' || event_date)[:16])::UBIGINT % 9223372036854775808)::BIGINT
           AS ga_session_id,
       min(event_timestamp_us) AS start_us,
       max(event_timestamp_us) AS end_us
FROM stage_gameplay g
GROUP BY user_pseudo_id, event_date, g.country
HAVING count(DISTINCT event_timestamp_us) > 1
