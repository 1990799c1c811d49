-- uses: long_sales, winning_reports
SELECT
    store_id,
    product_id,
    date,
    coalesce(winner.units_sold, history.units_sold) AS units_sold,
    report_id,
    CASE
        WHEN history.date IS NULL THEN 'inserted'
        WHEN report_id IS NULL OR winner.units_sold = history.units_sold THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM long_sales AS history
FULL JOIN winning_reports AS winner USING (store_id, product_id, date)
