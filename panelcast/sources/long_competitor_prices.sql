-- uses: numeric_cells
SELECT store_id, product_id, date, number AS competitor_price
FROM numeric_cells
WHERE source = 'competitor_wide'
