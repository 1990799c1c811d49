-- uses: long_sales
SELECT * FROM long_sales
