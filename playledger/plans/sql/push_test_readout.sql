-- uses: observed_days, assign_variant
WITH arms AS (
    SELECT day_offset,
           count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'control' AND retained) AS control_retained,
           count(*) FILTER (variant = 'treatment') AS treatment_users,
           count(*) FILTER (variant = 'treatment' AND retained) AS treatment_retained,
           treatment_retained / nullif(treatment_users, 0) - control_retained / nullif(control_users, 0) AS lift,
           avg(retained::INT) AS pooled
    FROM (SELECT unnest([1, 2, 7])::BIGINT AS day_offset)
    LEFT JOIN (FROM observed_days JOIN assign_variant USING (user_pseudo_id) WHERE experiment = 'day1_push')
        USING (day_offset)
    GROUP BY day_offset
)
SELECT * EXCLUDE (pooled),
       if(pooled IN (0, 1), NULL, lift / sqrt(pooled * (1 - pooled) * (1 / control_users + 1 / treatment_users)))
           AS z_score,
       ifnull(abs(z_score) > 1.96, false) AS significant
FROM arms
