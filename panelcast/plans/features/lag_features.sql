-- uses: long_sales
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
    lag_1 / nullif(lag_30 + 1, 0) AS lag_30_ratio
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date)
