-- The series and days to forecast.
SELECT DISTINCT store_id, product_id, strptime(header, 'd_%Y_%m_%d')::DATE AS date
FROM test_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
