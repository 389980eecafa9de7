-- uses: exact_players
SELECT user_pseudo_id, is_payer,
       is_payer AND row_number() OVER (PARTITION BY is_payer ORDER BY md5(user_pseudo_id), user_pseudo_id) <= 25
           AS in_payer_stratum,
       row_number() OVER (ORDER BY md5(user_pseudo_id), user_pseudo_id) <= 25 AS in_general_stratum
FROM exact_players
QUALIFY in_payer_stratum OR in_general_stratum
