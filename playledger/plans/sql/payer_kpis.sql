-- uses: exact_players
SELECT count(*) AS players,
       count(*) FILTER (is_payer) AS payers,
       payers / nullif(players, 0) AS conversion_rate,
       sum(total_iap_revenue_usd)::DOUBLE / nullif(payers, 0) AS arppu_usd,
       ifnull(sum(total_iap_revenue_usd) FILTER (payer_segment = 'whale'), 0)::DOUBLE
           / nullif(sum(total_iap_revenue_usd), 0) AS whale_share
FROM exact_players
