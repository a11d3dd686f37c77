WITH customers AS (
    SELECT customernumber,
           ((SELECT max(paymentdate) FROM src_payments) - max(paymentdate))::INTEGER AS recency_days,
           count(*) AS frequency, sum(amount) AS paid, count(*) OVER () AS n
    FROM src_payments
    GROUP BY customernumber
)
SELECT customernumber, recency_days, frequency, paid::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY paid) - 1) // n)::INTEGER AS m_score
FROM customers
