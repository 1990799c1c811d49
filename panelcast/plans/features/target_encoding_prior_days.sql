-- A group's sales up to a date, less those of the date itself, are its earlier sales.
-- uses: all_days
SELECT
    store_id,
    product_id,
    date,
    (sum(units) OVER product - sum(units) OVER product_day)
        / nullif(sum(n) OVER product - sum(n) OVER product_day, 0) AS prior_product_mean,
    (sum(units) OVER store - sum(units) OVER store_day)
        / nullif(sum(n) OVER store - sum(n) OVER store_day, 0) AS prior_store_mean,
    (sum(units) OVER weekdays - sum(units) OVER product_day)
        / nullif(sum(n) OVER weekdays - sum(n) OVER product_day, 0) AS prior_dow_product_mean,
    (sum(units) OVER months - sum(units) OVER product_day)
        / nullif(sum(n) OVER months - sum(n) OVER product_day, 0) AS prior_month_product_mean
FROM (SELECT *, coalesce(units_sold, 0) AS units, (units_sold IS NOT NULL)::INT AS n FROM all_days)
WINDOW
    product AS (PARTITION BY product_id ORDER BY date),
    store AS (PARTITION BY store_id ORDER BY date),
    weekdays AS (PARTITION BY product_id, isodow(date) ORDER BY date),
    months AS (PARTITION BY product_id, month(date) ORDER BY date),
    product_day AS (PARTITION BY product_id, date),
    store_day AS (PARTITION BY store_id, date)
