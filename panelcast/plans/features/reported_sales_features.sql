-- uses: winning_reports
SELECT
    report.store_id,
    report.product_id,
    report.date,
    report.units_sold,
    max(week.units_sold) FILTER (report.date - week.date = 1) AS lag_1,
    max(week.units_sold) FILTER (report.date - week.date = 7) AS lag_7,
    avg(week.units_sold) FILTER (report.date - week.date < 7) AS rolling_mean_7
FROM winning_reports AS report
JOIN winning_reports AS week USING (store_id, product_id)
WHERE report.date - week.date BETWEEN 0 AND 7
GROUP BY ALL
