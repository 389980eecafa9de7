-- uses: observed_days
WITH devices AS (
    SELECT user_pseudo_id, first(device_os ORDER BY event_timestamp_us, device_os) AS device_os
    FROM stage_gameplay WHERE device_os IS NOT NULL GROUP BY ALL
), labelled AS (
    SELECT unnest(['payer_segment', 'country', 'tier', 'device_os']) AS dimension,
           unnest([payer_segment, country, ifnull(tier, 3)::VARCHAR, ifnull(device_os, 'unknown')]) AS dimension_value,
           day_offset, retained
    FROM observed_days LEFT JOIN devices USING (user_pseudo_id) LEFT JOIN country_tiers USING (country)
    WHERE day_offset IN (1, 7, 30)
)
SELECT dimension, dimension_value, day_offset,
       count(*) AS cohort_size, count(*) FILTER (retained) AS retained_users, avg(retained::INT) AS retention_rate
FROM labelled
GROUP BY ALL
