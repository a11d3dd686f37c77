WITH RECURSIVE
-- include: sources/delivered_cells
,
checked AS (
    SELECT table_name, file_id, record_number, any_value(landed_at) AS landed_at,
           list(if(kind = 'text', text, whole::VARCHAR) ORDER BY column_position) AS value,
           'bad_' || arg_min(column_name, column_position) FILTER (
               CASE WHEN text IS NULL THEN NOT nullable
                    WHEN kind = 'text' THEN length(text) > max_length
                    WHEN kind = 'date' THEN instant IS NULL
                    ELSE whole IS NULL
                         OR kind = 'int' AND TRY_CAST(whole AS INTEGER) IS NULL
                         OR kind = 'smallint' AND TRY_CAST(whole AS SMALLINT) IS NULL
                         OR kind = 'money' AND abs(number) >= 100000000
               END) AS failure
    FROM typed_cells
    GROUP BY table_name, file_id, record_number
),
sound AS (SELECT * FROM checked WHERE failure IS NULL),
offices AS (SELECT value[1] FROM sound WHERE table_name = 'offices'),
staff AS (
    SELECT value[1] AS id, value[7] AS manager, file_id, record_number
    FROM sound WHERE table_name = 'employees' AND value[6] IN (FROM offices)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC NULLS LAST, file_id DESC, record_number DESC) = 1
),
cut_off AS (
    SELECT id FROM staff WHERE manager NOT IN (SELECT id FROM staff)
    UNION
    SELECT staff.id FROM staff JOIN cut_off ON staff.manager = cut_off.id
),
employees AS (SELECT id FROM staff WHERE id NOT IN (FROM cut_off)),
customers AS (
    SELECT value[1] FROM sound
    WHERE table_name = 'customers' AND (value[12] IS NULL OR value[12] IN (FROM employees))
),
productlines AS (SELECT value[1] FROM sound WHERE table_name = 'productlines'),
orders AS (
    SELECT value[1] FROM sound WHERE table_name = 'orders' AND value[7] IN (FROM customers)
),
products AS (
    SELECT value[1] FROM sound WHERE table_name = 'products' AND value[3] IN (FROM productlines)
),
judged AS (
    SELECT table_name,
           value[1:if(table_name IN ('orderdetails', 'payments'), 2, 1)] AS key,
           CASE WHEN failure IS NOT NULL THEN failure
                WHEN table_name = 'employees' AND value[6] NOT IN (FROM offices)
                    THEN 'unknown_officecode'
                WHEN table_name = 'employees' AND staff.id IS NULL THEN 'superseded'
                WHEN staff.id IN (FROM cut_off) THEN 'unknown_reportsto'
                WHEN table_name = 'customers' AND value[12] IS NOT NULL
                     AND value[12] NOT IN (FROM employees)
                    THEN 'unknown_salesrepemployeenumber'
                WHEN table_name = 'products' AND value[3] NOT IN (FROM productlines)
                    THEN 'unknown_productline'
                WHEN table_name = 'orders' AND value[7] NOT IN (FROM customers)
                     OR table_name = 'payments' AND value[1] NOT IN (FROM customers)
                    THEN 'unknown_customernumber'
                WHEN table_name = 'orderdetails' AND value[1] NOT IN (FROM orders)
                    THEN 'unknown_ordernumber'
                WHEN table_name = 'orderdetails' AND value[2] NOT IN (FROM products)
                    THEN 'unknown_productcode'
           END AS refusal
    FROM checked LEFT JOIN staff USING (file_id, record_number)
)
SELECT table_name, verdict, count(*) AS record_count
FROM (SELECT table_name,
             coalesce(refusal, if(row_number() OVER (PARTITION BY table_name, key, refusal) = 1,
                                  'accepted', 'superseded')) AS verdict
      FROM judged)
GROUP BY ALL
