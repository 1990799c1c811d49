-- uses: long_sales
SELECT DISTINCT store_id, product_id, date, category, region, units_sold
FROM long_sales
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
