-- uses: stage_ads
SELECT a.*, ifnull(tier, 3) AS tier FROM stage_ads a LEFT JOIN country_tiers USING (country)
