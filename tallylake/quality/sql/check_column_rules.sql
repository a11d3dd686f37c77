WITH
-- include: sources/delivered_cells
SELECT table_name, column_name,
       CASE WHEN text IS NULL THEN if(nullable, NULL, 'not_null')
            WHEN kind = 'text' THEN if(length(text) > max_length, 'max_length', NULL)
            WHEN kind = 'date' THEN if(instant IS NULL, 'bad_type', NULL)
            WHEN NOT is_number THEN 'bad_type'
            WHEN whole IS NULL
                 OR kind = 'int' AND TRY_CAST(whole AS INTEGER) IS NULL
                 OR kind = 'smallint' AND TRY_CAST(whole AS SMALLINT) IS NULL
                 OR kind = 'money' AND abs(number) >= 100000000 THEN 'out_of_range'
       END AS rule_name,
       count(*) AS violations
FROM typed_cells
WHERE accepted AND rule_name IS NOT NULL
GROUP BY ALL
