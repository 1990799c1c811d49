-- Each report of the feed once, typed and checked.
SELECT
    *,
    store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
        AND units_sold IS NOT NULL AS is_valid
FROM (
    SELECT DISTINCT
        report_id,
        store_id,
        product_id,
        sale_date AS date,
        reported_at,
        CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(cell) AS DOUBLE))
            THEN TRY_CAST(trim(cell) AS DOUBLE)
        END AS units_sold
    FROM (SELECT * RENAME (units_sold AS cell) FROM sales_feed)
)
