-- uses: long_sales, long_prices
SELECT
    *,
    last_value(price IGNORE NULLS) OVER series
        / nullif(lag(price IGNORE NULLS) OVER series, 0) - 1 AS price_change_pct,
    last_value(units_sold IGNORE NULLS) OVER series
        / nullif(lag(units_sold IGNORE NULLS) OVER series, 0) - 1 AS sales_change_pct,
    lag(price, 1) OVER series AS price_lag_1,
    lag(price, 3) OVER series AS price_lag_3
FROM long_sales
LEFT JOIN long_prices USING (store_id, product_id, date)
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
