-- uses: long_sales, first_regions
SELECT
    *,
    if(region IS NULL, NULL, coalesce(sum(units_sold) OVER day, 0)) AS region_total_sales,
    if(region IS NULL, NULL, avg(units_sold) OVER day) AS region_avg_sales
FROM long_sales
LEFT JOIN first_regions USING (store_id)
WINDOW day AS (PARTITION BY region, date)
