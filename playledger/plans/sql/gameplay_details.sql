SELECT event_timestamp AS event_timestamp_us,
       make_timestamp(event_timestamp) AS event_timestamp,
       try_strptime(shard_suffix, '%Y%m%d')::DATE AS event_date,
       event_name,
       user_pseudo_id,
       geo.country AS country,
       platform,
       device.category AS device_category,
       device.operating_system AS device_os,
       traffic_source.name AS traffic_source_name,
       traffic_source.medium AS traffic_source_medium,
       traffic_source.source AS traffic_source_source,
       [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1] AS engagement_time_msec,
       [coalesce(p.value.int_value, try_cast(floor(p.value.double_value) AS BIGINT))
        FOR p IN event_params IF p.key = 'level'][1] AS level,
       [p.value.string_value FOR p IN event_params IF p.key = 'product_id'][1] AS product_id,
       load_date
FROM game_events
WHERE user_pseudo_id IS NOT NULL
  AND regexp_full_match(shard_suffix, '[0-9]{8}')
  AND try_strptime(shard_suffix, '%Y%m%d') BETWEEN DATE '2018-08-01' AND DATE '2018-12-31'
