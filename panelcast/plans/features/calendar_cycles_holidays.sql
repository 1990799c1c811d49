-- uses: all_days
SELECT
    store_id,
    product_id,
    date,
    sin(2 * pi() * month(date) / 12) AS month_sin,
    cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_sin,
    cos(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_cos,
    sin(2 * pi() * dayofyear(date) / 365) AS dayofyear_sin,
    cos(2 * pi() * dayofyear(date) / 365) AS dayofyear_cos,
    (month(date) = 11 AND isodow(date) = 4 AND (day(date) - 1) // 7 = 3)::INT AS on_thanksgiving,
    (month(date) = 11 AND isodow(date) = 5 AND (day(date) - 2) // 7 = 3)::INT AS on_black_friday
FROM all_days
