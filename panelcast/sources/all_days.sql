-- uses: long_sales, forecast_days
SELECT store_id, product_id, date, false AS is_test, units_sold FROM long_sales
UNION ALL
SELECT store_id, product_id, date, true, NULL FROM forecast_days
