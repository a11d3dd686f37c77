WITH
-- include: reports/valued_lines
,
quarterly AS (
    SELECT productline, year(orderdate)::INTEGER AS order_year, quarter(orderdate)::INTEGER AS order_quarter,
           sum(quantityordered)::BIGINT AS units, sum(value) AS charged,
           sum(quantityordered::DECIMAL(20) * buyprice) AS cost,
           sum(quantityordered::DECIMAL(20) * msrp) AS listed
    FROM lines JOIN src_orders USING (ordernumber) JOIN src_products USING (productcode)
    GROUP BY ALL
)
SELECT productline, order_year, order_quarter, units,
       charged::DOUBLE AS revenue, cost::DOUBLE AS total_cost, listed::DOUBLE AS list_value,
       if(charged > 0, (charged - cost)::DOUBLE / charged::DOUBLE, NULL) AS margin_rate,
       if(listed > 0, (listed - charged)::DOUBLE / listed::DOUBLE, NULL) AS discount_rate
FROM quarterly
