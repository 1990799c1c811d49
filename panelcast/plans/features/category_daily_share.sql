-- uses: long_sales, first_categories
SELECT
    *,
    if(category IS NULL, NULL, coalesce(sum(units_sold) OVER day, 0)) AS category_total_sales,
    if(category IS NULL, NULL, avg(units_sold) OVER day) AS category_avg_sales,
    units_sold / nullif(category_total_sales + 1, 0) AS product_category_share
FROM long_sales
LEFT JOIN first_categories USING (product_id)
WINDOW day AS (PARTITION BY category, date)
