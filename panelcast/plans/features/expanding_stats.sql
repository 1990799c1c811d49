-- uses: long_sales
SELECT
    *,
    avg(units_sold) OVER series AS expanding_mean,
    stddev_samp(units_sold) OVER series AS expanding_std,
    max(units_sold) OVER series AS expanding_max
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date)
