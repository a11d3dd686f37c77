SELECT customernumber, checknumber, paymentdate, amount::DOUBLE AS amount,
       lag(checknumber) OVER series AS previous_checknumber,
       (paymentdate - lag(paymentdate) OVER series)::INTEGER AS days_apart
FROM src_payments
WHERE amount > 0
WINDOW series AS (PARTITION BY customernumber, amount ORDER BY paymentdate, checknumber)
QUALIFY days_apart <= 3
