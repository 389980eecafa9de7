-- uses: stage_purchases
SELECT *, coalesce(price_usd, 0)::DECIMAL(28, 8) AS paid
FROM stage_purchases
WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
