-- uses: exact_players
SELECT user_pseudo_id, ltv_usd::DOUBLE AS ltv_usd, rank() OVER best AS ltv_rank, percent_rank() OVER best AS pct_rank
FROM exact_players p
WINDOW best AS (ORDER BY p.ltv_usd DESC)
