-- uses: validation_pairs, member_blends, time_split
WITH blends AS (
    FROM member_blends JOIN time_split USING (store_id, product_id, date) WHERE split = 'validation'
)
SELECT
    model_name,
    is_ensemble,
    count(*) AS n,
    avg(abs(residual)) AS mae,
    CASE
        WHEN count(DISTINCT units_sold) > 1 THEN 1 - avg(residual ** 2) / var_pop(units_sold)
    END AS r2,
    (row_number() OVER (ORDER BY round(mae, 8), model_name, is_ensemble))::INT AS rank
FROM (
    SELECT model_name, false AS is_ensemble, units_sold, residual FROM validation_pairs
    UNION ALL
    SELECT 'Ensemble (Top 3)', true, units_sold, units_sold - mean_forecast FROM blends
    UNION ALL
    SELECT 'Weighted Ensemble', true, units_sold, units_sold - weighted_forecast FROM blends
)
GROUP BY model_name, is_ensemble
