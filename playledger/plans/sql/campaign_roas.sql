-- uses: player_ages, attribution_backfill
WITH installed AS (
    SELECT a.traffic_source_name AS campaign, cpi_usd::DECIMAL(28, 8) AS cost, payer_segment,
           (SELECT sum(total_revenue_usd) FROM aged_fact f WHERE f.user_pseudo_id = p.user_pseudo_id AND age <= 7)
               AS revenue
    FROM player_ages p
    JOIN attribution_backfill a USING (user_pseudo_id)
    LEFT JOIN install_costs c ON c.traffic_source_name = a.traffic_source_name AND cost_date = first_seen_date
    WHERE observed_age >= 7
      AND user_pseudo_id IN (SELECT user_pseudo_id FROM stage_gameplay WHERE event_name = 'first_open')
      AND a.traffic_source_name IN (SELECT traffic_source_name FROM install_costs)
)
SELECT campaign,
       count(cost) AS installs,
       count(*) - count(cost) AS uncosted_installs,
       ifnull(sum(cost), 0)::DOUBLE AS cost_usd,
       ifnull(sum(revenue) FILTER (cost IS NOT NULL), 0)::DOUBLE AS revenue_d7_usd,
       revenue_d7_usd / nullif(cost_usd, 0) AS roas_d7,
       count(cost) FILTER (payer_segment = 'whale') AS whales,
       cost_usd / nullif(whales, 0) AS cost_per_whale_usd
FROM installed
GROUP BY campaign
