-- uses: winning_reports
SELECT
    store_id,
    product_id,
    day.date,
    day.units_sold,
    (day.units_sold - avg(recent.units_sold))
        / (stddev_samp(recent.units_sold) + 1) AS sales_zscore_30d,
    count(*)::INT AS n_days,
    if(sales_zscore_30d > 0, 'high', 'low') AS direction
FROM winning_reports AS day
JOIN winning_reports AS recent USING (store_id, product_id)
WHERE recent.date BETWEEN day.date - 29 AND day.date
GROUP BY store_id, product_id, day.date, day.units_sold
HAVING abs(round(sales_zscore_30d, 8)) > 2
