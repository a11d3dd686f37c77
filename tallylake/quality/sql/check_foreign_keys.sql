WITH links (child_table, child_column, missing_key, parent_table) AS (
    SELECT 'products', 'productline', productline, 'productlines' FROM src_products
    UNION ALL SELECT 'employees', 'reportsto', reportsto::VARCHAR, 'employees' FROM src_employees
    UNION ALL SELECT 'employees', 'officecode', officecode, 'offices' FROM src_employees
    UNION ALL SELECT 'customers', 'salesrepemployeenumber', salesrepemployeenumber::VARCHAR, 'employees'
              FROM src_customers
    UNION ALL SELECT 'payments', 'customernumber', customernumber::VARCHAR, 'customers' FROM src_payments
    UNION ALL SELECT 'orders', 'customernumber', customernumber::VARCHAR, 'customers' FROM src_orders
    UNION ALL SELECT 'orderdetails', 'ordernumber', ordernumber::VARCHAR, 'orders' FROM src_orderdetails
    UNION ALL SELECT 'orderdetails', 'productcode', productcode, 'products' FROM src_orderdetails
),
parents (parent_table, missing_key) AS (
    SELECT 'productlines', productline FROM src_productlines
    UNION ALL SELECT 'employees', employeenumber::VARCHAR FROM src_employees
    UNION ALL SELECT 'offices', officecode FROM src_offices
    UNION ALL SELECT 'customers', customernumber::VARCHAR FROM src_customers
    UNION ALL SELECT 'orders', ordernumber::VARCHAR FROM src_orders
    UNION ALL SELECT 'products', productcode FROM src_products
)
SELECT *, count(*) AS orphan_rows
FROM links ANTI JOIN parents USING (parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
