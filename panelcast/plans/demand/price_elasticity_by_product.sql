-- uses: long_sales, long_prices
SELECT
    product_id,
    count(*) AS n_moves,
    median(y / x) AS median_elasticity,
    if(count(*) >= 3 AND count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope_elasticity
FROM (
    SELECT
        product_id,
        price / lag(price) OVER series - 1 AS x,
        units_sold / lag(units_sold) OVER series - 1 AS y
    FROM long_sales
    JOIN long_prices USING (store_id, product_id, date)
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
    QUALIFY price > 0
        AND lag(price) OVER series > 0
        AND price <> lag(price) OVER series
        AND units_sold IS NOT NULL
        AND lag(units_sold) OVER series > 0
)
GROUP BY ALL
