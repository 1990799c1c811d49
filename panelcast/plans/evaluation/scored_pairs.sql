-- uses: finite_predictions, time_split
SELECT *, units_sold - prediction AS residual
FROM finite_predictions
JOIN time_split USING (store_id, product_id, date)
