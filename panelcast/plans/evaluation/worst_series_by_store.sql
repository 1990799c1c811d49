-- uses: validation_pairs
SELECT
    model_name,
    store_id,
    product_id,
    (row_number() OVER worst_first)::INT AS rank,
    count(*) AS n,
    avg(abs(residual)) AS mae,
    avg(units_sold) AS mean_units
FROM validation_pairs
GROUP BY model_name, store_id, product_id
WINDOW worst_first AS (
    PARTITION BY model_name, store_id ORDER BY round(avg(abs(residual)), 8) DESC, product_id
)
QUALIFY rank <= 5
