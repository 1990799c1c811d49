-- uses: merged_panel
WITH stacked AS (
    FROM merged_panel UNPIVOT INCLUDE NULLS (
        value FOR feature IN (units_sold, price, discount, promotion, competitor_price)
    )
    WHERE NOT is_test
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS n_pairs,
    CASE
        WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM stacked AS a
JOIN stacked AS b USING (store_id, product_id, date)
GROUP BY ALL
