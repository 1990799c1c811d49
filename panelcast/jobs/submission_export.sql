-- uses: submitted_units
SELECT model_name, concat_ws('_', store_id, product_id, date) AS id, units_sold
FROM submitted_units
