SELECT customernumber, customer_lifetime_value,
       count(ordernumber) AS order_count,
       count(ordernumber) - count(shippeddate) AS unshipped_orders,
       avg(shippeddate - orderdate) AS avg_fulfillment_days
FROM (SELECT customernumber, sum(amount)::DOUBLE AS customer_lifetime_value
      FROM src_payments
      GROUP BY customernumber)
LEFT JOIN src_orders USING (customernumber)
GROUP BY customernumber, customer_lifetime_value
