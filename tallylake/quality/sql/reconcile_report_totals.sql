WITH
-- include: reports/valued_lines
,
reports AS (SELECT unnest(['sales_by_country', 'monthly_revenue', 'clv', 'product_perf']) AS report),
source_rows (report, value, dropped) AS (
    SELECT 'sales_by_country', amount, customernumber NOT IN (SELECT customernumber FROM src_customers)
    FROM src_payments
    UNION ALL
    SELECT unnest(['monthly_revenue', 'clv']), amount, false FROM src_payments
    UNION ALL
    SELECT 'product_perf', value, productcode NOT IN (SELECT productcode FROM src_products) FROM lines
)
SELECT report,
       count(value) AS source_rows,
       coalesce(sum(value), 0)::DOUBLE AS source_total,
       count(value) FILTER (dropped) AS dropped_rows,
       coalesce(sum(value) FILTER (dropped), 0)::DOUBLE AS dropped_total,
       coalesce(sum(value) FILTER (NOT dropped), 0)::DOUBLE AS report_total
FROM reports LEFT JOIN source_rows USING (report)
GROUP BY report
