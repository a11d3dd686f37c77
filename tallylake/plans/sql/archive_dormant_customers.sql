WITH dormant AS (
    SELECT customernumber
    FROM (SELECT customernumber, orderdate AS day FROM src_orders
          UNION ALL SELECT customernumber, paymentdate FROM src_payments)
    GROUP BY customernumber HAVING max(day) < '2023-01-01'
), placed AS (
    SELECT 'customers' AS table_name, customernumber IN (FROM dormant) AS moves,
           creditlimit::DECIMAL(38, 2) AS money
    FROM src_customers
    UNION ALL SELECT 'orders', customernumber IN (FROM dormant), NULL FROM src_orders
    UNION ALL SELECT 'payments', customernumber IN (FROM dormant), amount FROM src_payments
    UNION ALL SELECT 'orderdetails',
                     ordernumber IN (SELECT ordernumber FROM src_orders JOIN dormant USING (customernumber)),
                     quantityordered * priceeach::DECIMAL(28, 2)
              FROM src_orderdetails
)
SELECT layer, table_name, count(placed.moves) AS row_count,
       if(table_name = 'orders', NULL, coalesce(sum(money), 0))::DOUBLE AS money_total
FROM (SELECT *, unnest(['customers', 'orders', 'orderdetails', 'payments']) AS table_name
      FROM (VALUES ('curated', false), ('archive', true)) layers (layer, moves))
LEFT JOIN placed USING (table_name, moves)
GROUP BY layer, table_name
