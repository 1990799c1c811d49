-- uses: all_days
SELECT
    store_id,
    product_id,
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    isodow(date)::INT - 1 AS dayofweek,
    dayofyear(date)::INT AS dayofyear,
    weekofyear(date)::INT AS weekofyear,
    quarter(date)::INT AS quarter,
    (isodow(date) > 5)::INT AS is_weekend,
    (isodow(date) <= 5)::INT AS is_weekday,
    (month(date - 1) <> month(date))::INT AS is_month_start,
    (month(date + 1) <> month(date))::INT AS is_month_end,
    (quarter(date - 1) <> quarter(date))::INT AS is_quarter_start,
    (quarter(date + 1) <> quarter(date))::INT AS is_quarter_end,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(date) % 12 // 3 + 1] AS season,
    0 AS is_holiday,
    (strftime(date, '%m-%d') >= '12-20')::INT AS is_christmas_week,
    (dayofyear(date) <= 7)::INT AS is_new_year_week,
    0 AS is_thanksgiving_week,
    0 AS is_black_friday,
    (last_day(date) - date)::INT AS days_to_month_end,
    day(date)::INT AS days_from_month_start
FROM all_days
