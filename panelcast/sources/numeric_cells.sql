-- Every distinct cell of the sales and signal tables, as text and as a number.
SELECT DISTINCT
    source,
    store_id,
    product_id,
    strptime(header, 'd_%Y_%m_%d')::DATE AS date,
    cell,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(cell) AS DOUBLE))
        THEN TRY_CAST(trim(cell) AS DOUBLE)
    END AS number
FROM (
    SELECT 'train_wide' AS source, *
    FROM train_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'test_wide' AS source, *
    FROM test_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'prices_wide' AS source, *
    FROM prices_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'discounts_wide' AS source, *
    FROM discounts_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'promotions_wide' AS source, *
    FROM promotions_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'competitor_wide' AS source, *
    FROM competitor_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_')))
)
