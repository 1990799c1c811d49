-- uses: validation_pairs
WITH observed AS (
    SELECT model_name, residual AS v FROM validation_pairs
),
ranges AS (
    SELECT
        model_name,
        min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM observed
    GROUP BY ALL
),
counts AS (
    SELECT model_name, least(floor(50 * (v - low) / (high - low)), 49)::INT AS bin, count(*) AS n
    FROM observed
    JOIN ranges USING (model_name)
    GROUP BY ALL
)
SELECT
    model_name,
    bin,
    low + (high - low) / 50 * bin AS bin_start,
    low + (high - low) / 50 * (bin + 1) AS bin_end,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (model_name, bin)
