WITH
-- include: plans/refreshed_tables
SELECT unnest(['landing', 'curated']) AS layer, table_name, row_count, NULL::DOUBLE AS measure_total
FROM table_sizes
UNION ALL
SELECT 'presentation', table_name, row_count, coalesce(measure_total, 0)::DOUBLE
FROM report_sizes
