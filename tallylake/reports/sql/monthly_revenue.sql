SELECT strftime(paymentdate, '%Y-%m') AS year_month, sum(amount)::DOUBLE AS monthly_revenue
FROM src_payments
GROUP BY year_month
