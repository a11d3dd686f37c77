WITH
-- include: sources/delivered_cells
SELECT file_id, t[1] AS productcode, t[2] AS productname, t[3] AS productline, t[4] AS productscale,
       t[5] AS productvendor, t[6] AS productdescription, t[7] AS quantityinstock,
       t[8] AS buyprice, t[9] AS msrp
FROM (SELECT file_id, list(text ORDER BY column_position) AS t
      FROM cells
      WHERE table_name = 'products'
      GROUP BY file_id, record_number)
