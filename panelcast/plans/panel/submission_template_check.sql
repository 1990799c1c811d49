-- uses: forecast_days
SELECT id, if(listed.id IS NULL, 'missing', 'unexpected') AS problem
FROM (SELECT DISTINCT concat_ws('_', store_id, product_id, date) AS id FROM forecast_days) AS needed
FULL JOIN sample_submission AS listed USING (id)
WHERE listed.id IS NULL OR needed.id IS NULL
