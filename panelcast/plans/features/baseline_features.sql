-- uses: time_split, forecast_days
SELECT
    store_id,
    product_id,
    date,
    split,
    units_sold,
    coalesce(store_code, -1)::INT AS store_id_encoded,
    coalesce(product_code, -1)::INT AS product_id_encoded,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    isodow(date)::INT - 1 AS dayofweek,
    dayofyear(date)::INT AS dayofyear
FROM (FROM time_split UNION ALL BY NAME SELECT *, 'test' AS split FROM forecast_days)
LEFT JOIN (
    SELECT DISTINCT store_id, dense_rank() OVER (ORDER BY store_id) - 1 AS store_code
    FROM train_wide
) USING (store_id)
LEFT JOIN (
    SELECT DISTINCT product_id, dense_rank() OVER (ORDER BY product_id) - 1 AS product_code
    FROM train_wide
) USING (product_id)
