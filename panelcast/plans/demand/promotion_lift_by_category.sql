-- uses: long_sales, long_promotions
SELECT
    category,
    count(DISTINCT (store_id, product_id)) AS n_series,
    count(*) AS n_promoted_days,
    sum(units_sold) AS promoted_units,
    sum(base) AS base_units,
    promoted_units / nullif(base_units, 0) - 1 AS lift
FROM (
    SELECT
        *,
        avg(units_sold) FILTER (promotion = 0) OVER (PARTITION BY store_id, product_id) AS base
    FROM long_sales
    JOIN long_promotions USING (store_id, product_id, date)
)
JOIN (SELECT DISTINCT * FROM products WHERE category IS NOT NULL) USING (product_id)
WHERE promotion = 1 AND units_sold IS NOT NULL AND base IS NOT NULL
GROUP BY category
