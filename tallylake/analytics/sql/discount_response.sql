WITH sold AS (
    SELECT productline, quantityordered AS quantity,
           1 - (priceeach * 100)::DOUBLE / (msrp * 100)::DOUBLE AS discount
    FROM src_orderdetails JOIN src_products USING (productcode)
    WHERE quantityordered > 0 AND priceeach > 0 AND msrp > 0
)
SELECT productline, count(*) AS line_count,
       if(count(DISTINCT discount) > 1, regr_slope(quantity, discount), NULL) AS slope,
       if(count(DISTINCT discount) > 1, regr_intercept(quantity, discount), NULL) AS intercept,
       if(count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1,
          regr_r2(quantity, discount), NULL) AS r_squared
FROM sold
GROUP BY productline
