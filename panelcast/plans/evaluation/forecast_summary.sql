-- uses: submitted_units
SELECT
    model_name,
    count(units_sold) AS n,
    count(*) FILTER (units_sold IS NULL) AS n_missing,
    count(*) FILTER (prediction < 0) AS n_negative,
    avg(units_sold) AS mean_units,
    median(units_sold) AS median_units,
    min(units_sold) AS min_units,
    max(units_sold) AS max_units
FROM submitted_units
GROUP BY ALL
