-- uses: player_ages
SELECT *, list_contains(active_ages, day_offset) AS retained
FROM (SELECT *, unnest(range(31)) AS day_offset FROM player_ages)
WHERE day_offset <= observed_age
