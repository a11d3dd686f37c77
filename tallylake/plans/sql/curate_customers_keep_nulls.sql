WITH
-- include: sources/delivered_cells
SELECT c[1].whole AS customernumber, c[2].text AS customername, c[3].text AS contactlastname,
       c[4].text AS contactfirstname, c[5].text AS phone, c[6].text AS addressline1,
       c[7].text AS addressline2, c[8].text AS city, c[9].text AS state, c[10].text AS postalcode,
       c[11].text AS country, c[12].whole AS salesrepemployeenumber, c[13].number AS creditlimit,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS ingest_ts, 'sales_mysql' AS source
FROM (SELECT list(typed_cells ORDER BY column_position) AS c
      FROM typed_cells
      WHERE table_name = 'customers' AND accepted
      GROUP BY file_id, record_number)
