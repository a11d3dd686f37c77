WITH
-- include: sources/declared_columns
,
-- include: sources/source_cells
SELECT table_name, column_name, declared.column_position,
       CASE kind WHEN 'text' THEN 'string' WHEN 'smallint' THEN 'int'
                 WHEN 'money' THEN 'decimal(10,2)' ELSE kind END AS data_type,
       count(source_cells.table_name) AS row_count,
       count(source_cells.table_name) - count(text) AS null_count
FROM declared LEFT JOIN source_cells USING (table_name, column_position)
GROUP BY table_name, column_name, declared.column_position, kind
