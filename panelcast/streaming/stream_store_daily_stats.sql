-- uses: winning_reports
SELECT
    store_id,
    date,
    sum(units_sold) AS store_total_sales,
    avg(units_sold) AS store_avg_sales,
    max(units_sold) AS store_max_sales,
    count(*) AS store_sales_count
FROM winning_reports
GROUP BY ALL
