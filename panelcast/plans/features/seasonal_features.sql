-- uses: long_sales
SELECT
    *,
    lag(units_sold, 7) OVER series AS same_day_1w_ago,
    lag(units_sold, 14) OVER series AS same_day_2w_ago,
    lag(units_sold, 21) OVER series AS same_day_3w_ago,
    lag(units_sold, 28) OVER series AS same_day_4w_ago,
    lag(units_sold, 30) OVER series AS same_day_last_month,
    lag(units_sold, 365) OVER series AS same_day_last_year,
    avg(units_sold) OVER (
        PARTITION BY store_id, product_id, isodow(date) ORDER BY date ROWS 3 PRECEDING
    ) AS weekly_pattern,
    avg(units_sold) OVER (
        PARTITION BY store_id, product_id, month(date) ORDER BY date ROWS 2 PRECEDING
    ) AS monthly_pattern
FROM long_sales
WINDOW
    series AS (PARTITION BY store_id, product_id ORDER BY date)
