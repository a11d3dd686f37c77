WITH
-- include: sources/delivered_cells
SELECT coalesce(c[1].whole, 0) AS ordernumber, c[2].instant::DATE AS orderdate,
       c[3].instant::DATE AS requireddate, c[4].instant::DATE AS shippeddate,
       coalesce(c[5].text, 'None') AS status, coalesce(c[6].text, 'None') AS comments,
       coalesce(c[7].whole, 0) AS customernumber,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS ingest_ts, 'sales_mysql' AS source
FROM (SELECT list(typed_cells ORDER BY column_position) AS c
      FROM typed_cells
      WHERE table_name = 'orders' AND accepted
      GROUP BY file_id, record_number)
