-- uses: stage_gameplay
SELECT shard_suffix, count(*) AS row_count, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT load_date) AS deliveries, ifnull(sum(len(event_params)), 0)::BIGINT AS param_entries,
       (SELECT count(*) FROM stage_gameplay WHERE strftime(event_date, '%Y%m%d') = shard_suffix) AS staged_rows
FROM game_events
GROUP BY shard_suffix
