-- uses: forecast_days, time_split, long_prices
SELECT
    store_id,
    product_id,
    coalesce(n, 0) AS n_labelled,
    first_labelled,
    last_labelled,
    n_priced_days,
    store_id NOT IN (SELECT store_id FROM train_wide) AS store_is_new,
    product_id NOT IN (SELECT product_id FROM train_wide) AS product_is_new
FROM (
    SELECT store_id, product_id, count(price) AS n_priced_days
    FROM forecast_days
    LEFT JOIN long_prices USING (store_id, product_id, date)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        store_id, product_id, count(*) AS n, min(date) AS first_labelled, max(date) AS last_labelled
    FROM time_split
    GROUP BY ALL
) USING (store_id, product_id)
