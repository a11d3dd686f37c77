WITH merged AS (
    SELECT *
    FROM (SELECT * EXCLUDE (source) FROM order_loads UNION ALL BY NAME SELECT * FROM src_orders)
    QUALIFY row_number() OVER (PARTITION BY ordernumber ORDER BY ingest_ts DESC NULLS LAST) = 1
)
SELECT m.*,
       CASE WHEN s.ordernumber IS NULL THEN 'inserted'
            WHEN (m.orderdate, m.requireddate, m.shippeddate, m.status, m.comments, m.customernumber)
                 IS DISTINCT FROM
                 (s.orderdate, s.requireddate, s.shippeddate, s.status, s.comments, s.customernumber)
                THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged m LEFT JOIN src_orders s ON s.ordernumber = m.ordernumber
