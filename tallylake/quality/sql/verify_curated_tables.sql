WITH
-- include: sources/declared_columns
,
-- include: sources/source_cells
,
kinds AS (
    SELECT table_name, list(kind ORDER BY column_position) AS kinds FROM declared GROUP BY table_name
)
SELECT table_name, column_name, if(text = '', 'empty_to_null', 'null_to_zero') AS kind,
       count(*) AS row_count
FROM source_cells JOIN declared USING (table_name, column_position)
WHERE text = '' OR text IS NULL AND declared.kind NOT IN ('text', 'date')
GROUP BY 1, 2, 3
UNION ALL
SELECT table_name, NULL, 'unchanged', count(texts) FILTER (len(list_filter(
           texts, lambda text, i: text = '' OR text IS NULL AND kinds[i] NOT IN ('text', 'date'))) = 0)
FROM kinds LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
