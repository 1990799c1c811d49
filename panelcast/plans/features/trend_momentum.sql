-- uses: long_sales
SELECT
    *,
    CASE
        WHEN count(units_sold) OVER last_7 = greatest(count(*) OVER last_7, 3)
        THEN regr_slope(units_sold, date - DATE '2024-01-01') OVER last_7
    END AS trend_slope_7d,
    CASE
        WHEN count(units_sold) OVER last_14 = greatest(count(*) OVER last_14, 3)
        THEN regr_slope(units_sold, date - DATE '2024-01-01') OVER last_14
    END AS trend_slope_14d,
    CASE
        WHEN count(units_sold) OVER last_30 = greatest(count(*) OVER last_30, 3)
        THEN regr_slope(units_sold, date - DATE '2024-01-01') OVER last_30
    END AS trend_slope_30d,
    lag(units_sold, 1) OVER series - lag(units_sold, 7) OVER series AS momentum_7d,
    lag(units_sold, 1) OVER series - lag(units_sold, 30) OVER series AS momentum_30d,
    100 * momentum_7d / nullif(lag(units_sold, 7) OVER series + 1, 0) AS roc_7d,
    100 * momentum_30d / nullif(lag(units_sold, 30) OVER series + 1, 0) AS roc_30d
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_14 AS (series ROWS 13 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)
