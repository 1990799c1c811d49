-- uses: long_prices
SELECT
    *,
    price - lag(price, 1) OVER series AS price_change_1d,
    price - lag(price, 7) OVER series AS price_change_7d,
    price / nullif(avg(price) OVER last_7 + 1, 0) AS price_vs_7d_avg,
    price / nullif(avg(price) OVER last_30 + 1, 0) AS price_vs_30d_avg
FROM long_prices
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)
