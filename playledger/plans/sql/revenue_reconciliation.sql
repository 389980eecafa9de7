-- uses: exact_players
WITH amounts AS (
    SELECT 'ad' AS revenue_stream, user_pseudo_id, event_date, revenue_usd::DECIMAL(28, 8) AS usd,
           row_number() OVER (PARTITION BY a) AS copy
    FROM stage_ads a WHERE event_name = 'ad_revenue'
    UNION ALL
    SELECT 'iap', user_pseudo_id, event_date, price_usd::DECIMAL(28, 8), row_number() OVER (PARTITION BY p)
    FROM stage_purchases p
), marts (revenue_stream, in_fact, in_players) AS (
    VALUES
        ('ad', (SELECT sum(ad_revenue_usd) FROM exact_fact), (SELECT sum(total_ad_revenue_usd) FROM exact_players)),
        ('iap', (SELECT sum(iap_revenue_usd) FROM exact_fact), (SELECT sum(total_iap_revenue_usd) FROM exact_players))
), totals AS (
    SELECT revenue_stream,
           ifnull(sum(usd), 0) AS raw_usd,
           ifnull(sum(usd) FILTER (user_pseudo_id IS NULL), 0) AS no_user_usd,
           ifnull(sum(usd) FILTER (user_pseudo_id IS NOT NULL AND event_date IS NULL), 0) AS no_date_usd,
           ifnull(max(in_fact), 0) AS fact_usd,
           ifnull(max(in_players), 0) AS players_usd,
           ifnull(sum(usd) FILTER (user_pseudo_id IS NOT NULL AND event_date IS NOT NULL AND copy > 1), 0)
               AS repeated_usd
    FROM marts LEFT JOIN amounts USING (revenue_stream)
    GROUP BY ALL
)
SELECT revenue_stream, COLUMNS('_usd$')::DOUBLE,
       fact_usd = raw_usd - no_user_usd - no_date_usd AND players_usd = fact_usd AS balanced
FROM totals
