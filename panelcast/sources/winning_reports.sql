-- uses: distinct_reports
SELECT store_id, product_id, date, units_sold, report_id, count(*) OVER day AS n_reports
FROM distinct_reports
WHERE is_valid
WINDOW day AS (PARTITION BY store_id, product_id, date)
QUALIFY row_number() OVER (day ORDER BY reported_at DESC, report_id DESC) = 1
