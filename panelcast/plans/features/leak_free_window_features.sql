-- uses: long_sales
SELECT
    *,
    avg(units_sold) OVER prior_7 AS prior_mean_7,
    stddev_samp(units_sold) OVER prior_7 AS prior_std_7,
    max(units_sold) OVER prior_7 AS prior_max_7,
    avg(units_sold) OVER prior_30 AS prior_mean_30,
    stddev_samp(units_sold) OVER prior_30 AS prior_std_30,
    max(units_sold) OVER prior_30 AS prior_max_30,
    avg(units_sold) OVER prior_90 AS prior_mean_90,
    stddev_samp(units_sold) OVER prior_90 AS prior_std_90,
    max(units_sold) OVER prior_90 AS prior_max_90,
    avg(units_sold) OVER prior_all AS prior_expanding_mean,
    avg(units_sold) OVER (
        PARTITION BY store_id, product_id, isodow(date)
        ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS prior_weekly_pattern
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date),
    prior_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    prior_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    prior_90 AS (series ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING),
    prior_all AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
