WITH
-- include: reports/valued_lines
,
owed AS (
    SELECT *, sum(value) OVER (PARTITION BY customernumber ORDER BY orderdate, ordernumber) AS owed_so_far
    FROM valued_orders
    WHERE value > 0 AND status <> 'Cancelled'
),
received AS (
    SELECT *, sum(amount) OVER (PARTITION BY customernumber ORDER BY paymentdate, checknumber) AS paid_so_far
    FROM src_payments
    WHERE amount > 0
),
shares AS (
    SELECT *, least(owed_so_far, paid_so_far) - greatest(owed_so_far - value, paid_so_far - amount) AS shared
    FROM owed JOIN received USING (customernumber)
)
SELECT customernumber, checknumber, ordernumber, shared::DOUBLE AS allocated,
       (paymentdate - orderdate)::INTEGER AS days_to_pay
FROM shares
WHERE shared > 0
