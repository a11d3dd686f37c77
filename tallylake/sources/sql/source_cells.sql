-- Every value of the eight source tables as text, with its table and column position.
source_rows AS (
    SELECT 'customers' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM src_customers
    UNION ALL SELECT 'employees', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_employees
    UNION ALL SELECT 'offices', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_offices
    UNION ALL SELECT 'orderdetails', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_orderdetails
    UNION ALL SELECT 'orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_orders
    UNION ALL SELECT 'payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_payments
    UNION ALL SELECT 'productlines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_productlines
    UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM src_products
),
source_cells AS (
    SELECT table_name, generate_subscripts(texts, 1) AS column_position, unnest(texts) AS text
    FROM source_rows
)
