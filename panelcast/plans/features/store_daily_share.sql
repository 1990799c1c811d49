-- uses: long_sales
SELECT
    *,
    coalesce(sum(units_sold) OVER store_day, 0) AS store_total_sales,
    avg(units_sold) OVER store_day AS store_avg_sales,
    max(units_sold) OVER store_day AS store_max_sales,
    count(units_sold) OVER store_day AS store_sales_count,
    units_sold / nullif(store_total_sales + 1, 0) AS product_store_share
FROM long_sales
WINDOW store_day AS (PARTITION BY store_id, date)
