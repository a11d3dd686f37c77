SELECT * EXCLUDE (ingest_ts, source),
       (shippeddate - orderdate)::INTEGER AS fulfillment_days,
       min(ingest_ts) OVER (PARTITION BY ordernumber) AS first_seen,
       ingest_ts
FROM order_loads
QUALIFY row_number() OVER (PARTITION BY ordernumber ORDER BY ingest_ts DESC) = 1
