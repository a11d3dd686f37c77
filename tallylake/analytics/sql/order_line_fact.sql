WITH
-- include: reports/valued_lines
SELECT ordernumber, productcode, quantityordered, value::DOUBLE AS revenue, orderdate, status,
       customernumber, productline, (quantityordered::DECIMAL(20) * buyprice)::DOUBLE AS line_cost,
       c.country, salesrepemployeenumber, officecode, territory
FROM lines
LEFT JOIN src_orders USING (ordernumber)
LEFT JOIN src_products USING (productcode)
LEFT JOIN src_customers c USING (customernumber)
LEFT JOIN src_employees ON employeenumber = salesrepemployeenumber
LEFT JOIN src_offices USING (officecode)
