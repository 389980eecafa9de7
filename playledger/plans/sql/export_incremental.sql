-- uses: loaded_timeline
-- A first run. Events that share an insert id are represented by the one with the smallest name.
SELECT user_pseudo_id || '-' || event_timestamp_us AS insert_id, 1 AS run, user_pseudo_id AS user_id,
       floor(event_timestamp_us * 0.001)::BIGINT AS time, min(event_name) AS event_type
FROM loaded_timeline
GROUP BY ALL
