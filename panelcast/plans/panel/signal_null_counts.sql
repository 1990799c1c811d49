-- uses: merged_panel
SELECT store_id, column_name, n_rows, n_rows - n_filled AS n_null, n_null / n_rows AS null_share
FROM (
    SELECT
        store_id,
        count(*) AS n_rows,
        count(units_sold) AS units_sold,
        count(price) AS price,
        count(discount) AS discount,
        count(promotion) AS promotion,
        count(competitor_price) AS competitor_price,
        count(weather) AS weather,
        count(category) AS category,
        count(region) AS region
    FROM merged_panel
    WHERE NOT is_test
    GROUP BY store_id
) UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (store_id, n_rows))))
