-- uses: long_sales
SELECT
    *,
    stddev_samp(units_sold) OVER last_7
        / nullif(avg(units_sold) OVER last_7 + 1, 0) AS volatility_7d,
    stddev_samp(units_sold) OVER last_14
        / nullif(avg(units_sold) OVER last_14 + 1, 0) AS volatility_14d,
    stddev_samp(units_sold) OVER last_30
        / nullif(avg(units_sold) OVER last_30 + 1, 0) AS volatility_30d,
    (units_sold - avg(units_sold) OVER last_30)
        / (stddev_samp(units_sold) OVER last_30 + 1) AS sales_zscore_30d,
    if(round(sales_zscore_30d, 8) > 2, 1, 0) AS is_unusually_high,
    if(round(sales_zscore_30d, 8) < -2, 1, 0) AS is_unusually_low
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_14 AS (series ROWS 13 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)
