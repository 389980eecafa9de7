-- uses: exact_players
SELECT first_seen_date,
       count(*) AS cohort_size,
       count(*) FILTER (is_payer) AS payers,
       sum(ltv_usd)::DECIMAL(28, 2)::DOUBLE AS total_ltv
FROM exact_players
GROUP BY ALL
HAVING cohort_size >= 50
