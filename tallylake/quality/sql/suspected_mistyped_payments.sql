WITH
-- include: reports/valued_lines
,
readings AS (
    SELECT customernumber, ordernumber, value, factor, round(value * factor, 2) AS amount
    FROM (SELECT *, unnest([1.0, 10.0, 0.1]) AS factor FROM valued_orders WHERE value > 0)
)
SELECT customernumber, checknumber, paymentdate, amount::DOUBLE AS amount,
       ordernumber, value::DOUBLE AS order_value, (amount - value)::DOUBLE AS overpaid
FROM src_payments JOIN readings USING (customernumber, amount)
WHERE amount > 0
QUALIFY factor <> 1 AND row_number() OVER (
    PARTITION BY customernumber, checknumber ORDER BY factor <> 1, ordernumber) = 1
