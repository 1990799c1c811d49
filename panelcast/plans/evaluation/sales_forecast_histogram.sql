-- uses: long_sales, finite_predictions
WITH observed AS (
    SELECT 'actual' AS source, units_sold AS v FROM long_sales WHERE units_sold IS NOT NULL
    UNION ALL
    SELECT 'forecast_' || model_name, prediction
    FROM finite_predictions
    WHERE date > (SELECT max(date) FROM long_sales)
),
ranges AS (
    SELECT
        source,
        min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM observed
    GROUP BY ALL
),
counts AS (
    SELECT source, least(floor(50 * (v - low) / (high - low)), 49)::INT AS bin, count(*) AS n
    FROM observed
    JOIN ranges USING (source)
    GROUP BY ALL
)
SELECT
    source,
    bin,
    low + (high - low) / 50 * bin AS bin_start,
    low + (high - low) / 50 * (bin + 1) AS bin_end,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (source, bin)
