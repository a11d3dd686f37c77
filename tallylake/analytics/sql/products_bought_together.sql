WITH entries AS (
    SELECT ordernumber, productcode, count(*) OVER (PARTITION BY productcode) AS orders
    FROM src_orderdetails
)
SELECT a.productcode AS product_a, b.productcode AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT ordernumber) FROM entries) / (a.orders * b.orders) AS lift
FROM entries a JOIN entries b ON a.ordernumber = b.ordernumber AND a.productcode < b.productcode
GROUP BY a.productcode, b.productcode, a.orders, b.orders
HAVING count(*) >= 3
