WITH
-- include: sources/declared_columns
,
-- include: sources/source_cells
SELECT table_name, column_name, declared.column_position,
       count(source_cells.table_name) AS record_count,
       count(source_cells.table_name) - count(nullif(text, '')) AS null_count,
       if(kind = 'text', coalesce(sum(length(text)), 0), NULL)::BIGINT AS text_length
FROM declared LEFT JOIN source_cells USING (table_name, column_position)
GROUP BY table_name, column_name, declared.column_position, kind
