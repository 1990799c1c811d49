-- uses: long_sales
SELECT *, if(date <= max(date) OVER () - 30, 'training', 'validation') AS split
FROM long_sales
WHERE units_sold IS NOT NULL
