WITH
-- include: reports/valued_lines
,
accounts AS (
    SELECT salesrepemployeenumber AS employeenumber,
           (SELECT count(*) FROM src_orders o WHERE o.customernumber = c.customernumber) AS orders,
           (SELECT sum(value) FROM valued_orders o WHERE o.customernumber = c.customernumber) AS ordered,
           (SELECT sum(amount) FROM src_payments p WHERE p.customernumber = c.customernumber) AS paid
    FROM src_customers c
)
SELECT employeenumber, officecode, count(*) AS customer_count, sum(orders)::BIGINT AS order_count,
       coalesce(sum(ordered), 0)::DOUBLE AS ordered_value, coalesce(sum(paid), 0)::DOUBLE AS total_sales,
       (rank() OVER (PARTITION BY officecode ORDER BY coalesce(sum(paid), 0) DESC))::INTEGER AS office_rank
FROM src_employees JOIN accounts USING (employeenumber)
GROUP BY employeenumber, officecode
