WITH
-- include: sources/typed_payments
,
current_payments AS (
    SELECT *
    FROM (SELECT * FROM typed_payments
          WHERE customernumber IS NOT NULL AND checknumber <> '' AND amount IS NOT NULL
          UNION ALL BY NAME
          SELECT * REPLACE (amount::DOUBLE AS amount) FROM src_payments)
    QUALIFY row_number() OVER (
        PARTITION BY customernumber, checknumber ORDER BY landed_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT customernumber, count(*) AS payment_count,
       -- Huge amounts are summed apart, lest they swallow the others before they cancel.
       fsum(if(abs(amount) < 1e13, amount, 0)) + fsum(if(abs(amount) >= 1e13, amount, 0))
           AS customer_lifetime_value
FROM current_payments
GROUP BY customernumber
