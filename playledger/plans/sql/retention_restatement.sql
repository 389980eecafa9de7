-- uses: fct_retention_cohorts
WITH known AS (
    SELECT user_pseudo_id, event_date, played
    FROM (
        SELECT *, true AS played FROM gameplay_details
        UNION ALL BY NAME FROM dated_ads
        UNION ALL BY NAME FROM dated_purchases
    )
    WHERE load_date < DATE '2018-09-15' AND user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
), known_players AS (
    SELECT min(event_date) AS cohort_date, list(event_date) FILTER (played) AS active_dates
    FROM known GROUP BY user_pseudo_id
), published AS (
    SELECT cohort_date, day_offset, count(*) AS old_size,
           count(*) FILTER (list_contains(active_dates, cohort_date + day_offset::INT)) AS old_retained
    FROM (SELECT *, unnest(range(31)) AS day_offset FROM known_players)
    WHERE cohort_date + day_offset::INT <= (SELECT max(event_date) FROM known WHERE played)
    GROUP BY ALL
)
SELECT cohort_date, day_offset,
       old_size, ifnull(cohort_size, 0) AS new_size,
       old_retained, ifnull(retained_users, 0) AS new_retained,
       old_retained / old_size AS old_rate, retention_rate AS new_rate
FROM published LEFT JOIN fct_retention_cohorts USING (cohort_date, day_offset)
WHERE old_size <> new_size OR old_retained <> new_retained
