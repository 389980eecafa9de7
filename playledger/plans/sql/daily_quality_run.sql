-- uses: quality_scan_raw, quality_scan_marts
SELECT table_name,
       count(*) AS checks,
       count(*) FILTER (NOT passed) AS failed,
       ifnull(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '') AS failed_checks,
       bool_and(bool_and(passed)) OVER () AS run_passed
FROM (FROM quality_scan_raw UNION ALL FROM quality_scan_marts)
GROUP BY table_name
