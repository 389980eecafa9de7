-- uses: gameplay_details
SELECT * EXCLUDE (level, product_id, load_date) FROM gameplay_details
