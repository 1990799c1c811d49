-- uses: merged_panel
SELECT
    store_id,
    product_id,
    date,
    price * promotion AS price_x_promotion,
    if(isodow(date) > 5, '1', '0') || '_' || category AS weekend_x_category,
    weather || '_' || (isodow(date) - 1) AS weather_x_dow,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(date) % 12 // 3 + 1]
        || '_' || product_id AS season_x_product
FROM merged_panel
WHERE NOT is_test
