-- uses: merged_panel, lag_features
SELECT
    store_id,
    product_id,
    date,
    merged_panel.units_sold,
    coalesce(price, median(price) OVER ()) AS price,
    coalesce(discount, median(discount) OVER ()) AS discount,
    coalesce(promotion, median(promotion) OVER ()) AS promotion,
    coalesce(competitor_price, median(competitor_price) OVER ()) AS competitor_price,
    coalesce(lag_1, median(lag_1) OVER ()) AS lag_1,
    coalesce(lag_7, median(lag_7) OVER ()) AS lag_7,
    coalesce(lag_365, median(lag_365) OVER ()) AS lag_365
FROM merged_panel
JOIN lag_features USING (store_id, product_id, date)
QUALIFY merged_panel.units_sold IS NOT NULL
