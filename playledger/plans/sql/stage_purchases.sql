-- uses: dated_purchases
SELECT * EXCLUDE (load_date, date_text) FROM dated_purchases
