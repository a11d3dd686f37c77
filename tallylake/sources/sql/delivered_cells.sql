-- include: sources/declared_columns
,
-- The delivered files taken apart: one cell per record and declared column.
files AS (
    SELECT *, string_split(split_part(csv_text, chr(10), 1), ',') AS header
    FROM landing_files
    WHERE table_name IN (SELECT table_name FROM declared)
),
rejected AS (
    SELECT DISTINCT file_id, table_name
    FROM files JOIN declared USING (table_name)
    WHERE NOT list_contains(header, column_name)
),
records AS (
    SELECT file_id, table_name, landed_at, header, record_number,
           regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM (SELECT *, unnest(lines) AS record, generate_subscripts(lines, 1) - 1 AS record_number
          FROM (SELECT *, regexp_extract_all(csv_text, '(?:[^"\n]|"[^"]*")+') AS lines FROM files))
    WHERE record_number > 0
),
cells AS (
    SELECT * EXCLUDE (field),
           nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS text
    FROM (SELECT file_id, landed_at, record_number, declared.*,
                 file_id NOT IN (SELECT file_id FROM rejected) AS accepted,
                 fields[list_position(header, column_name)] AS field
          FROM records JOIN declared USING (table_name))
)
,
-- include: sources/typed_cells
