WITH timed AS (
    SELECT DISTINCT user_pseudo_id, placement, event_name, event_timestamp_us AS us
    FROM ad_events
    WHERE user_pseudo_id IS NOT NULL AND placement IS NOT NULL AND event_timestamp_us IS NOT NULL
)
SELECT user_pseudo_id, placement, shown.us AS impression_us,
       max(other.us) FILTER (other.event_name = 'ad_request' AND shown.us - other.us BETWEEN 50000 AND 500000)
           AS request_us,
       min(other.us) FILTER (other.event_name = 'ad_revenue' AND other.us - shown.us BETWEEN 100000 AND 1000000)
           AS revenue_us,
       shown.us - request_us AS latency_us,
       revenue_us IS NOT NULL AS is_booked
FROM timed shown JOIN timed other USING (user_pseudo_id, placement)
WHERE shown.event_name = 'ad_impression' AND other.us BETWEEN shown.us - 1000000 AND shown.us + 1000000
GROUP BY user_pseudo_id, placement, shown.us
