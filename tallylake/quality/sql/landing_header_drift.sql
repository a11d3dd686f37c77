WITH
-- include: sources/delivered_cells
,
layouts AS (
    SELECT table_name, list(column_name ORDER BY column_position) AS names FROM declared GROUP BY ALL
),
counts AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (len(fields) <> len(header)) AS ragged
    FROM records
    GROUP BY file_id
)
SELECT file_id, table_name,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN header], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF n NOT IN names], ','), '') AS extra_columns,
       [n FOR n IN header IF n IN names] <> [n FOR n IN names IF n IN header] AS reordered,
       coalesce(records, 0) AS record_count,
       coalesce(ragged, 0) AS ragged_records
FROM files JOIN layouts USING (table_name) LEFT JOIN counts USING (file_id)
