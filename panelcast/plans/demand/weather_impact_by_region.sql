-- uses: time_split, melt_weather
SELECT
    region,
    weather,
    count(*) AS n,
    avg(units_sold) AS mean_units,
    sum(units_sold) / nullif(sum(usual), 0) AS sales_index
FROM (SELECT *, avg(units_sold) OVER (PARTITION BY store_id, product_id) AS usual FROM time_split)
JOIN melt_weather USING (store_id, date)
JOIN (SELECT DISTINCT * FROM stores WHERE region IS NOT NULL) USING (store_id)
WHERE weather IN ('Sunny', 'Cloudy', 'Rainy', 'Snowy')
GROUP BY ALL
