WITH
-- include: sources/typed_payments
SELECT strftime(paymentdate, '%Y-%m') AS year_month, count(*) AS payment_count,
       -- Huge amounts are summed apart, lest they swallow the others before they cancel.
       fsum(if(abs(amount) < 1e13, amount, 0)) + fsum(if(abs(amount) >= 1e13, amount, 0))
           AS monthly_revenue
FROM typed_payments
GROUP BY year_month
