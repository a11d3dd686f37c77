WITH
-- include: sources/typed_payments
SELECT country, count(*) AS payment_count,
       -- Huge amounts are summed apart, lest they swallow the others before they cancel.
       fsum(if(abs(amount) < 1e13, amount, 0)) + fsum(if(abs(amount) >= 1e13, amount, 0))
           AS total_sales
FROM (SELECT DISTINCT coalesce(customernumber, 0) AS customernumber, checknumber, paymentdate,
                      coalesce(amount, 0) AS amount
      FROM typed_payments)
JOIN src_customers USING (customernumber)
GROUP BY country
