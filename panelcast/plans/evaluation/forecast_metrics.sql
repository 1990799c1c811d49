-- uses: scored_pairs
SELECT
    model_name,
    split,
    count(*) AS n,
    avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse,
    CASE
        WHEN count(DISTINCT units_sold) > 1 THEN 1 - avg(residual ** 2) / var_pop(units_sold)
    END AS r2,
    avg(abs(residual) / greatest(abs(units_sold), 2.220446049250313e-16)) AS mape
FROM scored_pairs
GROUP BY ALL
