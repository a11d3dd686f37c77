WITH
-- include: sources/typed_payments
SELECT record_id, coalesce(customernumber, 0) AS customernumber, checknumber, paymentdate,
       coalesce(amount, 0) AS amount,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS ingest_ts, 'sales_mysql' AS source
FROM typed_payments
