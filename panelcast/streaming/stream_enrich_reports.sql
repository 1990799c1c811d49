-- uses: distinct_reports, long_prices, long_promotions
-- uses: melt_weather, first_categories, first_regions
SELECT * EXCLUDE (reported_at, is_valid)
FROM distinct_reports
LEFT JOIN long_prices USING (store_id, product_id, date)
LEFT JOIN long_promotions USING (store_id, product_id, date)
LEFT JOIN melt_weather USING (store_id, date)
LEFT JOIN first_categories USING (product_id)
LEFT JOIN first_regions USING (store_id)
WHERE is_valid
