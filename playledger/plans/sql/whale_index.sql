-- uses: exact_players, attribution_backfill
WITH devices AS (
    SELECT user_pseudo_id, first(device_os ORDER BY event_timestamp_us, device_os) AS device_os
    FROM stage_gameplay WHERE device_os IS NOT NULL GROUP BY ALL
), labelled AS (
    SELECT unnest(['country', 'device_os', 'campaign']) AS dimension,
           unnest([country, ifnull(device_os, 'unknown'), traffic_source_name]) AS dimension_value,
           is_payer, payer_segment
    FROM exact_players LEFT JOIN devices USING (user_pseudo_id) LEFT JOIN attribution_backfill USING (user_pseudo_id)
)
SELECT dimension, dimension_value,
       count(*) AS players,
       count(*) FILTER (is_payer) AS payers,
       count(*) FILTER (payer_segment = 'whale') AS whales,
       whales / players AS whale_rate,
       whale_rate / (SELECT nullif(avg((payer_segment = 'whale')::INT), 0) FROM exact_players) AS whale_index
FROM labelled
GROUP BY dimension, dimension_value
