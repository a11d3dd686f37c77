-- The runs numbered in time order, and each customer once per run that holds it.
runs AS (
    SELECT ingest_ts, row_number() OVER (ORDER BY ingest_ts) AS run
    FROM (SELECT DISTINCT ingest_ts FROM customer_loads)
),
versions AS (
    SELECT DISTINCT * EXCLUDE (source) FROM customer_loads JOIN runs USING (ingest_ts)
)
