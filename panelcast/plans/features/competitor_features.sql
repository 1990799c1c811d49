-- uses: long_prices, long_competitor_prices
SELECT
    *,
    price - competitor_price AS price_vs_competitor,
    price / nullif(competitor_price + 1, 0) AS price_competitor_ratio,
    if(price < competitor_price, 1, 0) AS is_cheaper_than_competitor
FROM long_prices
LEFT JOIN long_competitor_prices USING (store_id, product_id, date)
