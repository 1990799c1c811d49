-- uses: scored_pairs
SELECT
    model_name,
    avg(abs(residual)) FILTER (split = 'training') AS train_mae,
    avg(abs(residual)) FILTER (split = 'validation') AS validation_mae,
    validation_mae / nullif(train_mae, 0) AS ratio,
    CASE
        WHEN ratio BETWEEN 0.8 AND 1.2 THEN 'good'
        WHEN ratio > 1.2 THEN 'overfit'
        WHEN ratio < 0.8 THEN 'underfit'
    END AS verdict
FROM scored_pairs
GROUP BY model_name
