WITH
-- include: sources/delivered_cells
,
curated AS (
    SELECT table_name, column_name,
           CASE kind WHEN 'bigint' THEN coalesce(whole, 0)
                     WHEN 'money' THEN coalesce(number, 0)
                     WHEN 'date' THEN instant::DATE - DATE '1970-01-01'
                     WHEN 'text' THEN length(text)
                     ELSE coalesce(TRY_CAST(whole AS INTEGER), 0) END AS measure
    FROM typed_cells
    WHERE accepted
)
SELECT table_name, column_name,
       count(curated.table_name) AS row_count,
       count(curated.table_name) - count(measure) AS null_count,
       coalesce(fsum(measure), 0) AS column_total,
       (SELECT count(*) FROM rejected WHERE rejected.table_name = declared.table_name) AS rejected_files
FROM declared LEFT JOIN curated USING (table_name, column_name)
GROUP BY table_name, column_name
