SELECT
    store_id,
    product_id,
    list_sort(list_distinct(list(category))) AS categories,
    list_sort(list_distinct(list(region))) AS regions,
    count(*) AS fanout
FROM (SELECT DISTINCT store_id, product_id FROM train_wide)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
GROUP BY store_id, product_id
