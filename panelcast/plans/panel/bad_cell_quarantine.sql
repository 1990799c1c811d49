-- uses: numeric_cells
SELECT source, store_id, product_id, date, cell
FROM numeric_cells
WHERE source <> 'test_wide' AND number IS NULL AND trim(cell, ' ') <> ''
