-- uses: time_split
SELECT
    count(*) AS n_rows,
    count(DISTINCT (store_id, product_id)) AS n_series,
    count(DISTINCT store_id) AS n_stores,
    count(DISTINCT product_id) AS n_products,
    min(date) AS first_date,
    max(date) AS last_date,
    min(units_sold) AS min_units,
    max(units_sold) AS max_units,
    avg(units_sold) AS mean_units,
    median(units_sold) AS median_units
FROM time_split
