-- uses: loaded_timeline
SELECT * EXCLUDE (load_date) FROM loaded_timeline
