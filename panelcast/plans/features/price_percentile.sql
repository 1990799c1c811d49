-- uses: long_prices
SELECT
    * EXCLUDE (recent),
    CASE WHEN price IS NOT NULL THEN
        (len([p FOR p IN recent IF p < price]) + len([p FOR p IN recent IF p <= price]) + 1)
            * 50 / list_count(recent)
    END AS price_percentile_30d
FROM (
    SELECT *, list(price) OVER (series ROWS 29 PRECEDING) AS recent
    FROM long_prices
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
)
