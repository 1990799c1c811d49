-- uses: numeric_cells
SELECT store_id, product_id, date, number AS units_sold
FROM numeric_cells
WHERE source = 'train_wide'
