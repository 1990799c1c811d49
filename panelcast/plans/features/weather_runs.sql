-- uses: long_sales, melt_weather
WITH changes AS (
    SELECT * EXCLUDE (units_sold), if(weather = lag(weather) OVER series, 0, 1) AS weather_change
    FROM long_sales
    LEFT JOIN melt_weather USING (store_id, date)
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
),
spells AS (
    SELECT *, (sum(weather_change) OVER series)::INT AS days_same_weather
    FROM changes
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
)
SELECT *, (row_number() OVER spell)::INT AS weather_run_days
FROM spells
WINDOW spell AS (PARTITION BY store_id, product_id, days_same_weather ORDER BY date)
