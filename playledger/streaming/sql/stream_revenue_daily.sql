-- uses: fct_revenue_daily
SELECT * FROM fct_revenue_daily
