WITH spells AS (
    SELECT *
    FROM (SELECT DISTINCT ordernumber, ingest_ts, status FROM order_loads WHERE status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ordernumber ORDER BY ingest_ts)
),
moves AS (
    SELECT ordernumber, status AS from_status, lead(status) OVER in_time AS to_status,
           (epoch_us(lead(ingest_ts) OVER in_time) - epoch_us(ingest_ts)) / 3600e6 AS hours
    FROM spells
    WINDOW in_time AS (PARTITION BY ordernumber ORDER BY ingest_ts)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT ordernumber) AS order_count,
       avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
