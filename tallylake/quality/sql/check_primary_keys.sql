WITH
-- include: sources/delivered_cells
,
-- Every table's key is its first column, or its first two.
keys AS (
    SELECT table_name, list(if(kind = 'text', text, whole::VARCHAR) ORDER BY column_position) AS key
    FROM typed_cells
    WHERE accepted AND column_position <= if(table_name IN ('orderdetails', 'payments'), 2, 1)
    GROUP BY table_name, file_id, record_number
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, count(*) AS record_count,
       if(list_count(key) < len(key), 'null_key', 'duplicate') AS problem
FROM keys
GROUP BY table_name, key
HAVING count(*) > 1 OR list_count(key) < len(key)
