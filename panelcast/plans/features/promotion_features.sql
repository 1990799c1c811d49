-- uses: long_promotions
SELECT
    *,
    CASE
        WHEN count(promotion) OVER last_30 = 0 THEN NULL
        WHEN count(*) FILTER (promotion = 1) OVER last_30 = 0 THEN 30
        ELSE count(*) FILTER (promotion = 0) OVER last_30
    END::DOUBLE AS days_since_promotion,
    sum(promotion) OVER last_7 AS promotion_rolling_7d
FROM long_promotions
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    last_7 AS (series ROWS 6 PRECEDING),
    last_30 AS (series ROWS 29 PRECEDING)
