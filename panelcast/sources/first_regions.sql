SELECT store_id, min(region) AS region FROM stores GROUP BY ALL
