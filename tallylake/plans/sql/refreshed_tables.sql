-- The size of each source table and of each report built from a landed copy of them, in which
-- empty strings have become null.
table_sizes (table_name, row_count) AS (
    SELECT 'customers', count(*) FROM src_customers
    UNION ALL SELECT 'employees', count(*) FROM src_employees
    UNION ALL SELECT 'offices', count(*) FROM src_offices
    UNION ALL SELECT 'orderdetails', count(*) FROM src_orderdetails
    UNION ALL SELECT 'orders', count(*) FROM src_orders
    UNION ALL SELECT 'payments', count(*) FROM src_payments
    UNION ALL SELECT 'productlines', count(*) FROM src_productlines
    UNION ALL SELECT 'products', count(*) FROM src_products
),
report_sizes (table_name, row_count, measure_total) AS (
    SELECT 'sales_by_country', count(DISTINCT country), sum(amount)
    FROM src_payments JOIN src_customers USING (customernumber)
    UNION ALL
    SELECT 'monthly_revenue', count(DISTINCT strftime(paymentdate, '%Y-%m')), sum(amount)
    FROM src_payments
    UNION ALL
    SELECT 'clv', count(DISTINCT customernumber), sum(amount) FROM src_payments
    UNION ALL
    SELECT 'product_perf', count(DISTINCT productcode), sum(quantityordered::DECIMAL(20) * priceeach)
    FROM src_orderdetails JOIN src_products USING (productcode)
    WHERE productcode <> ''
    UNION ALL
    SELECT 'order_fulfillment', count(*), sum(shippeddate - orderdate)::BIGINT FROM src_orders
)
