-- The blends of the three best forecasters on every day that any of them predicts.
-- uses: finite_predictions, model_ranking
SELECT
    store_id,
    product_id,
    date,
    count(*)::INT AS n_models,
    avg(prediction) AS mean_forecast,
    sum(weight * prediction) / sum(weight) AS weighted_forecast
FROM finite_predictions
JOIN model_ranking USING (model_name)
WHERE rank <= 3
GROUP BY ALL
