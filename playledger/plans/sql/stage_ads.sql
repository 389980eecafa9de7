-- uses: dated_ads
SELECT * EXCLUDE (load_date) FROM dated_ads
