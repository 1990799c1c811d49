-- uses: validation_pairs
WITH ranked AS (
    SELECT
        model_name,
        count(*) AS n,
        avg(abs(residual)) AS mae,
        CASE
            WHEN count(DISTINCT units_sold) > 1 THEN 1 - avg(residual ** 2) / var_pop(units_sold)
        END AS r2,
        (row_number() OVER (ORDER BY mae, model_name))::INT AS rank,
        if(rank <= 3, 1 / greatest(mae, 1e-12), 0) AS strength
    FROM validation_pairs
    GROUP BY model_name
)
SELECT * EXCLUDE (strength), strength / sum(strength) OVER () AS weight FROM ranked
