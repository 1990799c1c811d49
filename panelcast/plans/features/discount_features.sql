-- uses: long_discounts
SELECT
    *,
    if(discount > 0, 1, 0) AS has_discount,
    sum(discount) OVER last_7 AS discount_rolling_7d,
    sum(discount) OVER last_30 AS discount_rolling_30d
FROM long_discounts
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)
