-- uses: all_days, long_prices, long_discounts, long_promotions, long_competitor_prices
-- uses: melt_weather, first_categories, first_regions
SELECT *
FROM all_days
LEFT JOIN long_prices USING (store_id, product_id, date)
LEFT JOIN long_discounts USING (store_id, product_id, date)
LEFT JOIN long_promotions USING (store_id, product_id, date)
LEFT JOIN long_competitor_prices USING (store_id, product_id, date)
LEFT JOIN melt_weather USING (store_id, date)
LEFT JOIN first_categories USING (product_id)
LEFT JOIN first_regions USING (store_id)
