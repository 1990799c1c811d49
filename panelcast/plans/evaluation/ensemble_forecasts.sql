-- uses: forecast_days, member_blends
SELECT * REPLACE (coalesce(n_models, 0) AS n_models)
FROM forecast_days
LEFT JOIN member_blends USING (store_id, product_id, date)
