-- uses: long_sales, melt_weather
SELECT
    weather,
    weather IN ('Cloudy', 'Rainy', 'Snowy', 'Sunny') AS is_encoded,
    count(DISTINCT (store_id, date)) AS n_store_days,
    count(product_id) AS n_rows
FROM melt_weather
LEFT JOIN long_sales USING (store_id, date)
WHERE weather IS NOT NULL
GROUP BY weather
