-- uses: distinct_reports
SELECT
    store_id,
    reported_at::DATE AS report_day,
    count(*) AS n_reports,
    count(*) FILTER (NOT is_valid) AS n_invalid,
    count(*) FILTER (is_valid AND reported_at::DATE - date > 1) AS n_late,
    (max(reported_at::DATE - date) FILTER (is_valid))::INT AS max_delay_days
FROM distinct_reports
WHERE store_id IS NOT NULL
GROUP BY ALL
