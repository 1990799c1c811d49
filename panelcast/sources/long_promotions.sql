-- uses: numeric_cells
SELECT store_id, product_id, date, number AS promotion
FROM numeric_cells
WHERE source = 'promotions_wide'
