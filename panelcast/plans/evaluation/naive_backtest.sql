-- uses: time_split
WITH with_cutoffs AS (
    SELECT *, latest - 30 * unnest(range(1, 13))::INT AS cutoff, isodow(date) AS weekday
    FROM (SELECT *, max(date) OVER () AS latest FROM time_split)
),
levels AS (
    SELECT
        store_id,
        product_id,
        cutoff,
        arg_max(units_sold, date) AS last_value,
        avg(units_sold) FILTER (date > cutoff - 30) AS mean_30
    FROM with_cutoffs
    WHERE date <= cutoff
    GROUP BY ALL
),
weekdays AS (
    SELECT store_id, product_id, cutoff, weekday, avg(units_sold) AS weekday_mean
    FROM with_cutoffs
    WHERE date BETWEEN cutoff - 27 AND cutoff
    GROUP BY ALL
)
SELECT
    cutoff,
    method,
    count(*) AS n,
    avg(abs(units_sold - forecast)) AS mae,
    sqrt(avg((units_sold - forecast) ** 2)) AS rmse,
    avg(units_sold - forecast) AS bias
FROM (
    FROM with_cutoffs
    LEFT JOIN levels USING (store_id, product_id, cutoff)
    LEFT JOIN weekdays USING (store_id, product_id, cutoff, weekday)
    WHERE date BETWEEN cutoff + 1 AND cutoff + 30
) UNPIVOT (forecast FOR method IN (last_value, mean_30, weekday_mean))
GROUP BY ALL
