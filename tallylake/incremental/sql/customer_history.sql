WITH
-- include: incremental/customer_runs
,
stretches AS (
    SELECT customernumber, country, salesrepemployeenumber, creditlimit, island,
           min(ingest_ts) AS valid_from, max(run) + 1 AS run
    FROM (SELECT *, run - row_number() OVER (
                        PARTITION BY customernumber, country, salesrepemployeenumber, creditlimit
                        ORDER BY run) AS island
          FROM versions)
    GROUP BY ALL
)
SELECT customernumber,
       (row_number() OVER (PARTITION BY customernumber ORDER BY valid_from))::INTEGER AS version_number,
       country, salesrepemployeenumber, creditlimit, valid_from,
       ingest_ts AS valid_to, ingest_ts IS NULL AS is_current
FROM stretches LEFT JOIN runs USING (run)
