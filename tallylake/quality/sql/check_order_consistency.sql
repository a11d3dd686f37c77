SELECT ordernumber, 'shipped_before_ordered' AS problem FROM src_orders WHERE shippeddate < orderdate
UNION ALL
SELECT ordernumber, 'required_before_ordered' FROM src_orders WHERE requireddate < orderdate
UNION ALL
SELECT ordernumber, 'shipped_without_date' FROM src_orders
WHERE status = 'Shipped' AND shippeddate IS NULL
UNION ALL
SELECT ordernumber, 'open_with_ship_date' FROM src_orders
WHERE status IN ('In Process', 'On Hold') AND shippeddate IS NOT NULL
UNION ALL
SELECT ordernumber, 'no_lines' FROM src_orders ANTI JOIN src_orderdetails USING (ordernumber)
