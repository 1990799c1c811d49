-- uses: numeric_cells
SELECT store_id, product_id, date, number AS discount
FROM numeric_cells
WHERE source = 'discounts_wide'
