SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    count(n) AS n_unique,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM (
    VALUES ('products', 'product_id'), ('products', 'category'),
        ('stores', 'store_id'), ('stores', 'region')
) AS described (table_name, column_name)
LEFT JOIN (
    SELECT column_name, value, count(*) AS n
    FROM (
        FROM products UNPIVOT (value FOR column_name IN (product_id, category))
        UNION ALL
        FROM stores UNPIVOT (value FOR column_name IN (store_id, region))
    )
    GROUP BY ALL
) USING (column_name)
GROUP BY ALL
