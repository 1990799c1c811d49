-- uses: winning_reports, finite_predictions
SELECT
    model_name,
    date,
    count(*) AS n,
    avg(abs(units_sold - prediction)) AS mae,
    sqrt(avg((units_sold - prediction) ** 2)) AS rmse,
    avg(units_sold - prediction) AS bias
FROM winning_reports
JOIN finite_predictions USING (store_id, product_id, date)
GROUP BY ALL
