SELECT product_id, min(category) AS category FROM products GROUP BY ALL
