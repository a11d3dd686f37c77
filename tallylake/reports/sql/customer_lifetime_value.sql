SELECT customernumber, sum(amount)::DOUBLE AS customer_lifetime_value
FROM src_payments
GROUP BY customernumber
