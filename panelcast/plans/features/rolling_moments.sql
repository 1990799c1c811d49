-- uses: long_sales
SELECT
    *,
    avg(units_sold) OVER last_3 AS rolling_mean_3,
    stddev_samp(units_sold) OVER last_3 AS rolling_std_3,
    rolling_std_3 / nullif(rolling_mean_3 + 1, 0) AS rolling_cv_3,
    avg(units_sold) OVER last_7 AS rolling_mean_7,
    stddev_samp(units_sold) OVER last_7 AS rolling_std_7,
    rolling_std_7 / nullif(rolling_mean_7 + 1, 0) AS rolling_cv_7,
    avg(units_sold) OVER last_14 AS rolling_mean_14,
    stddev_samp(units_sold) OVER last_14 AS rolling_std_14,
    rolling_std_14 / nullif(rolling_mean_14 + 1, 0) AS rolling_cv_14,
    avg(units_sold) OVER last_30 AS rolling_mean_30,
    stddev_samp(units_sold) OVER last_30 AS rolling_std_30,
    rolling_std_30 / nullif(rolling_mean_30 + 1, 0) AS rolling_cv_30,
    avg(units_sold) OVER last_60 AS rolling_mean_60,
    stddev_samp(units_sold) OVER last_60 AS rolling_std_60,
    rolling_std_60 / nullif(rolling_mean_60 + 1, 0) AS rolling_cv_60,
    avg(units_sold) OVER last_90 AS rolling_mean_90,
    stddev_samp(units_sold) OVER last_90 AS rolling_std_90,
    rolling_std_90 / nullif(rolling_mean_90 + 1, 0) AS rolling_cv_90
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_3 AS (series ROWS 2 PRECEDING),
    last_7 AS (series ROWS 6 PRECEDING),
    last_14 AS (series ROWS 13 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING),
    last_60 AS (series ROWS 59 PRECEDING),
    last_90 AS (series ROWS 89 PRECEDING)
