-- uses: long_sales
SELECT
    *,
    avg(units_sold) OVER (PARTITION BY product_id ORDER BY date) AS product_mean_sales,
    stddev_samp(units_sold) OVER (PARTITION BY product_id ORDER BY date) AS product_std_sales,
    avg(units_sold) OVER (PARTITION BY store_id ORDER BY date) AS store_mean_sales,
    avg(units_sold) OVER (PARTITION BY product_id, isodow(date) ORDER BY date) AS dow_product_mean,
    avg(units_sold) OVER (PARTITION BY product_id, month(date) ORDER BY date) AS month_product_mean
FROM long_sales
