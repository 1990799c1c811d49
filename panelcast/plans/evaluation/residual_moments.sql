-- uses: validation_pairs
SELECT
    model_name,
    count(*) AS n,
    avg(residual) AS mean_residual,
    sqrt(avg(d ** 2)) AS std_residual,
    if(min(d) < max(d), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
    if(min(d) < max(d), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS excess_kurtosis
FROM (SELECT *, residual - avg(residual) OVER (PARTITION BY model_name) AS d FROM validation_pairs)
GROUP BY ALL
