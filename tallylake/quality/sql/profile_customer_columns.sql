WITH
-- include: sources/declared_columns
,
-- include: sources/source_cells
,
cells AS (
    SELECT *, count(text) OVER (PARTITION BY column_position, text) AS copies
    FROM source_cells
    WHERE table_name = 'customers'
)
SELECT column_name,
       count(copies) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY copies DESC, text) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM declared LEFT JOIN cells USING (table_name, column_position)
WHERE table_name = 'customers' AND kind = 'text'
GROUP BY column_name
