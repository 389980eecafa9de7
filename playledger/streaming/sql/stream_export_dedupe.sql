-- uses: event_timeline
-- Within one micro-batch, events that share an insert id are represented by the smallest name.
SELECT user_pseudo_id || '-' || event_timestamp_us AS insert_id,
       user_pseudo_id AS user_id,
       floor(event_timestamp_us * 0.001)::BIGINT AS time,
       min(event_name) AS event_type
FROM event_timeline
GROUP BY ALL
