WITH dated AS (
    SELECT *, max(ingest_ts) OVER (PARTITION BY load_date) AS last_run
    FROM (SELECT *, (ingest_ts AT TIME ZONE 'UTC')::DATE AS load_date FROM order_loads)
)
SELECT load_date,
       count(DISTINCT ingest_ts) > 1 AS replaced,
       if(replaced, count(DISTINCT dated) FILTER (ingest_ts = last_run), count(*)) AS row_count,
       count(DISTINCT ordernumber) FILTER (ingest_ts = last_run) AS order_count,
       max(ingest_ts) AS last_ingest_ts
FROM dated
GROUP BY load_date
