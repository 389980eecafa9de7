-- uses: stage_gameplay
WITH touches AS (
    SELECT user_pseudo_id,
           ifnull(first([traffic_source_name, traffic_source_medium, traffic_source_source]
                        ORDER BY event_timestamp_us, traffic_source_name NULLS FIRST,
                                 traffic_source_medium NULLS FIRST, traffic_source_source NULLS FIRST)
                      FILTER (coalesce(traffic_source_name, traffic_source_medium, traffic_source_source) IS NOT NULL),
                  [NULL, NULL, NULL]) AS touch
    FROM stage_gameplay GROUP BY ALL
), verdicts AS (
    SELECT user_pseudo_id, update_id, [traffic_source_name, traffic_source_medium, traffic_source_source] AS verdict
    FROM attribution_updates
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY decided_at_us DESC, update_id DESC) = 1
)
SELECT user_pseudo_id, source[1] AS traffic_source_name, source[2] AS traffic_source_medium,
       source[3] AS traffic_source_source, update_id, source IS DISTINCT FROM touch AS changed
FROM (SELECT *, ifnull(verdict, touch) AS source FROM touches LEFT JOIN verdicts USING (user_pseudo_id))
