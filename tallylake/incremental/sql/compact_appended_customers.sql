SELECT *,
       count(DISTINCT ingest_ts) OVER (PARTITION BY customernumber) AS run_count,
       ingest_ts = max(ingest_ts) OVER () AS in_latest_run
FROM customer_loads
QUALIFY row_number() OVER (PARTITION BY customernumber ORDER BY ingest_ts DESC) = 1
