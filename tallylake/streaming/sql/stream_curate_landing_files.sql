WITH
-- include: sources/delivered_cells
SELECT file_id, coalesce(c[1].whole, 0) AS ordernumber, c[2].instant::DATE AS orderdate,
       c[3].instant::DATE AS requireddate, c[4].instant::DATE AS shippeddate, c[5].text AS status,
       c[6].text AS comments, coalesce(c[7].whole, 0) AS customernumber,
       landed_at AS ingest_ts, 'sales_mysql' AS source
FROM (SELECT file_id, landed_at, list(typed_cells ORDER BY column_position) AS c
      FROM typed_cells
      WHERE table_name = 'orders' AND accepted
      GROUP BY file_id, landed_at, record_number)
