WITH
-- include: incremental/customer_runs
,
compared AS (
    SELECT coalesce(b.run, a.run + 1) AS run,
           coalesce(b.customernumber, a.customernumber) AS customernumber,
           CASE WHEN a.run IS NULL THEN 'inserted' WHEN b.run IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           concat_ws(',',
               if(a.customername IS DISTINCT FROM b.customername, 'customername', NULL),
               if(a.contactlastname IS DISTINCT FROM b.contactlastname, 'contactlastname', NULL),
               if(a.contactfirstname IS DISTINCT FROM b.contactfirstname, 'contactfirstname', NULL),
               if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
               if(a.addressline1 IS DISTINCT FROM b.addressline1, 'addressline1', NULL),
               if(a.addressline2 IS DISTINCT FROM b.addressline2, 'addressline2', NULL),
               if(a.city IS DISTINCT FROM b.city, 'city', NULL),
               if(a.state IS DISTINCT FROM b.state, 'state', NULL),
               if(a.postalcode IS DISTINCT FROM b.postalcode, 'postalcode', NULL),
               if(a.country IS DISTINCT FROM b.country, 'country', NULL),
               if(a.salesrepemployeenumber <> b.salesrepemployeenumber, 'salesrepemployeenumber', NULL),
               if(a.creditlimit <> b.creditlimit, 'creditlimit', NULL)) AS differing
    FROM versions a
    FULL JOIN versions b ON b.customernumber = a.customernumber AND b.run = a.run + 1
)
SELECT ingest_ts, customernumber, change_type,
       if(change_type = 'updated', differing, NULL) AS changed_columns
FROM compared JOIN runs USING (run)
WHERE run > 1 AND (change_type <> 'updated' OR differing <> '')
