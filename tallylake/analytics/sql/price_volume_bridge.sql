WITH
-- include: reports/valued_lines
,
yearly AS (
    SELECT productline, productcode, year(orderdate)::INTEGER AS order_year,
           sum(quantityordered) AS units, sum(value) AS value
    FROM lines JOIN src_orders USING (ordernumber) JOIN src_products USING (productcode)
    GROUP BY ALL
),
changes AS (
    SELECT productline, order_year, coalesce(b.value, 0) - coalesce(a.value, 0) AS change,
           coalesce(a.units > 0 AND b.units > 0, false) AS sold_in_both,
           if(sold_in_both, (b.units - a.units) * (a.value::DOUBLE / a.units), 0) AS volume
    FROM yearly b
    FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly) a
        USING (productline, productcode, order_year)
    WHERE order_year <= (SELECT year(max(orderdate)) FROM src_orders)
)
SELECT productline, order_year, sum(change)::DOUBLE AS revenue_change,
       sum(if(sold_in_both, change, 0))::DOUBLE - fsum(volume) AS price_effect,
       fsum(volume) AS volume_effect, sum(if(sold_in_both, 0, change))::DOUBLE AS range_effect
FROM changes
GROUP BY ALL
