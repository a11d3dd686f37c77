WITH loads AS (
    SELECT 'customers' AS table_name, customernumber AS key, ingest_ts FROM customer_loads
    UNION ALL
    SELECT 'orders', ordernumber, ingest_ts FROM order_loads
),
runs AS (
    SELECT table_name, ingest_ts,
           count(*) AS row_count,
           count(*) - count(DISTINCT key) AS repeated_rows,
           count(DISTINCT key) FILTER (ingest_ts = first_seen) AS new_keys
    FROM (SELECT *, min(ingest_ts) OVER (PARTITION BY table_name, key) AS first_seen FROM loads)
    GROUP BY ALL
)
SELECT *,
       (epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER in_time) / 3600000000
           AS hours_since_previous,
       row_count / avg(row_count) OVER (in_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS volume_ratio
FROM runs
WINDOW in_time AS (PARTITION BY table_name ORDER BY ingest_ts)
