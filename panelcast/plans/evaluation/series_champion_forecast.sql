-- uses: forecast_days, finite_predictions, validation_pairs
SELECT store_id, product_id, date, model_name, if(prediction < 0, 0, prediction) AS units_sold
FROM forecast_days
LEFT JOIN finite_predictions USING (store_id, product_id, date)
LEFT JOIN (
    SELECT model_name, store_id, product_id, round(avg(abs(residual)), 8) AS on_series
    FROM validation_pairs
    GROUP BY ALL
) USING (model_name, store_id, product_id)
LEFT JOIN (
    SELECT model_name, round(avg(abs(residual)), 8) AS overall FROM validation_pairs GROUP BY ALL
) USING (model_name)
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id, date
    ORDER BY on_series NULLS LAST, overall NULLS LAST, model_name
) = 1
