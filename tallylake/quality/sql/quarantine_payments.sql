WITH
-- include: sources/typed_payments
,
checked AS (
    SELECT *,
           CASE WHEN customernumber IS NULL THEN 'bad_customer'
                WHEN coalesce(length(checknumber), 0) NOT BETWEEN 1 AND 50 THEN 'bad_check'
                WHEN paymentdate IS NULL THEN 'bad_date'
                WHEN amount IS NULL OR abs(amount) >= 100000000 THEN 'bad_amount'
                WHEN customernumber NOT IN (SELECT customernumber FROM src_customers)
                    THEN 'unknown_customer'
           END AS failure
    FROM typed_payments
)
SELECT record_id,
       coalesce(failure, if(row_number() OVER latest_first = 1, 'accepted', 'superseded')) AS verdict
FROM checked
WINDOW latest_first AS (
    PARTITION BY failure, customernumber, checknumber ORDER BY landed_at DESC, record_id DESC
)
