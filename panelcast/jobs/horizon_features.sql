-- uses: all_days
SELECT store_id, product_id, date, coalesce(COLUMNS('^(lag|rolling|expanding)_'), 0)
FROM (
    SELECT
        *,
        lag(units_sold, 1) OVER series AS lag_1,
        lag(units_sold, 2) OVER series AS lag_2,
        lag(units_sold, 3) OVER series AS lag_3,
        lag(units_sold, 7) OVER series AS lag_7,
        lag(units_sold, 14) OVER series AS lag_14,
        lag(units_sold, 21) OVER series AS lag_21,
        lag(units_sold, 30) OVER series AS lag_30,
        lag(units_sold, 60) OVER series AS lag_60,
        lag(units_sold, 90) OVER series AS lag_90,
        lag(units_sold, 180) OVER series AS lag_180,
        lag(units_sold, 365) OVER series AS lag_365,
        lag_1 - lag_2 AS lag_1_diff,
        lag_1 - lag_7 AS lag_7_diff,
        lag_1 - lag_30 AS lag_30_diff,
        lag_1 / nullif(lag_7 + 1, 0) AS lag_7_ratio,
        lag_1 / nullif(lag_30 + 1, 0) AS lag_30_ratio,
        avg(units_sold) OVER last_3 AS rolling_mean_3,
        stddev_samp(units_sold) OVER last_3 AS rolling_std_3,
        min(units_sold) OVER last_3 AS rolling_min_3,
        max(units_sold) OVER last_3 AS rolling_max_3,
        median(units_sold) OVER last_3 AS rolling_median_3,
        rolling_std_3 / nullif(rolling_mean_3 + 1, 0) AS rolling_cv_3,
        avg(units_sold) OVER last_7 AS rolling_mean_7,
        stddev_samp(units_sold) OVER last_7 AS rolling_std_7,
        min(units_sold) OVER last_7 AS rolling_min_7,
        max(units_sold) OVER last_7 AS rolling_max_7,
        median(units_sold) OVER last_7 AS rolling_median_7,
        rolling_std_7 / nullif(rolling_mean_7 + 1, 0) AS rolling_cv_7,
        avg(units_sold) OVER last_14 AS rolling_mean_14,
        stddev_samp(units_sold) OVER last_14 AS rolling_std_14,
        min(units_sold) OVER last_14 AS rolling_min_14,
        max(units_sold) OVER last_14 AS rolling_max_14,
        median(units_sold) OVER last_14 AS rolling_median_14,
        rolling_std_14 / nullif(rolling_mean_14 + 1, 0) AS rolling_cv_14,
        avg(units_sold) OVER last_30 AS rolling_mean_30,
        stddev_samp(units_sold) OVER last_30 AS rolling_std_30,
        min(units_sold) OVER last_30 AS rolling_min_30,
        max(units_sold) OVER last_30 AS rolling_max_30,
        median(units_sold) OVER last_30 AS rolling_median_30,
        rolling_std_30 / nullif(rolling_mean_30 + 1, 0) AS rolling_cv_30,
        avg(units_sold) OVER last_60 AS rolling_mean_60,
        stddev_samp(units_sold) OVER last_60 AS rolling_std_60,
        min(units_sold) OVER last_60 AS rolling_min_60,
        max(units_sold) OVER last_60 AS rolling_max_60,
        median(units_sold) OVER last_60 AS rolling_median_60,
        rolling_std_60 / nullif(rolling_mean_60 + 1, 0) AS rolling_cv_60,
        avg(units_sold) OVER last_90 AS rolling_mean_90,
        stddev_samp(units_sold) OVER last_90 AS rolling_std_90,
        min(units_sold) OVER last_90 AS rolling_min_90,
        max(units_sold) OVER last_90 AS rolling_max_90,
        median(units_sold) OVER last_90 AS rolling_median_90,
        rolling_std_90 / nullif(rolling_mean_90 + 1, 0) AS rolling_cv_90,
        avg(units_sold) OVER series AS expanding_mean,
        stddev_samp(units_sold) OVER series AS expanding_std,
        max(units_sold) OVER series AS expanding_max
    FROM all_days
    WINDOW
        series AS (PARTITION BY store_id, product_id ORDER BY date),
        last_3 AS (series ROWS 2 PRECEDING),
        last_7 AS (series ROWS 6 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING),
        last_30 AS (series ROWS 29 PRECEDING),
        last_60 AS (series ROWS 59 PRECEDING),
        last_90 AS (series ROWS 89 PRECEDING)
)
WHERE is_test
