SELECT DISTINCT model_name, store_id, product_id, sale_date AS date, prediction
FROM model_forecasts
WHERE isfinite(prediction)
