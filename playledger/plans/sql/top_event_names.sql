SELECT shard_suffix,
       (row_number() OVER (PARTITION BY shard_suffix ORDER BY count(*) DESC, event_name))::INT AS position,
       event_name,
       count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY shard_suffix) AS share
FROM game_events
GROUP BY shard_suffix, event_name
QUALIFY position <= 5
