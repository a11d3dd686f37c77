WITH
-- include: sources/delivered_cells
,
links (table_name, column_name, parent_table) AS (VALUES
    ('products', 'productline', 'productlines'), ('employees', 'reportsto', 'employees'),
    ('employees', 'officecode', 'offices'), ('customers', 'salesrepemployeenumber', 'employees'),
    ('payments', 'customernumber', 'customers'), ('orders', 'customernumber', 'customers'),
    ('orderdetails', 'ordernumber', 'orders'), ('orderdetails', 'productcode', 'products')
),
keys AS (
    SELECT table_name, column_name, column_position, if(kind = 'text', text, whole::VARCHAR) AS key
    FROM typed_cells
    WHERE accepted AND key IS NOT NULL
)
SELECT table_name AS child_table, column_name AS child_column, key AS missing_key, parent_table,
       count(*) AS orphan_rows
FROM keys
JOIN links USING (table_name, column_name)
ANTI JOIN (SELECT table_name AS parent_table, key FROM keys WHERE column_position = 1)
    USING (parent_table, key)
GROUP BY ALL
