-- uses: exact_players
SELECT *, if(md5(experiment || '|' || user_pseudo_id)[1] BETWEEN '0' AND '7', 'control', 'treatment') AS variant
FROM (SELECT unnest(['starter_price', 'day1_push']) AS experiment, user_pseudo_id FROM exact_players)
