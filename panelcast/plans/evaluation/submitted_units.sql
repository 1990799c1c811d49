-- What each forecaster would hand in for every required series and day.
-- uses: forecast_days, finite_predictions
SELECT *, round_even(100 * if(prediction < 0, 0, prediction), 0) / 100 AS units_sold
FROM (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM model_forecasts)) AS model_name, *
    FROM forecast_days
)
LEFT JOIN finite_predictions USING (model_name, store_id, product_id, date)
