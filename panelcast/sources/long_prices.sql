-- uses: numeric_cells
SELECT store_id, product_id, date, number AS price
FROM numeric_cells
WHERE source = 'prices_wide'
