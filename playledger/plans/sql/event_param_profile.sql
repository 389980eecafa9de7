SELECT event_name, entry.key AS param_key,
       count(*) AS entry_count,
       count(DISTINCT event_number) AS event_count,
       count(entry.value.string_value) AS string_values,
       count(entry.value.int_value) AS int_values,
       count(entry.value.double_value) AS double_values,
       min(entry.value.int_value) AS min_int,
       max(entry.value.int_value) AS max_int
FROM (SELECT *, unnest(event_params) AS entry FROM (SELECT *, row_number() OVER () AS event_number FROM game_events))
WHERE entry.key IS NOT NULL
GROUP BY ALL
