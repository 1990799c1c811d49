-- uses: long_sales, melt_weather
SELECT
    * EXCLUDE (units_sold),
    if(weather = 'Cloudy', 1, 0) AS weather_cloudy,
    if(weather = 'Rainy', 1, 0) AS weather_rainy,
    if(weather = 'Snowy', 1, 0) AS weather_snowy,
    if(weather = 'Sunny', 1, 0) AS weather_sunny,
    weather_rainy + weather_snowy AS bad_weather,
    weather_sunny AS good_weather
FROM long_sales
LEFT JOIN melt_weather USING (store_id, date)
