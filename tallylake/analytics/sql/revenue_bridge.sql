WITH yearly AS (
    SELECT customernumber, year(paymentdate)::INTEGER AS payment_year, sum(amount) AS paid,
           payment_year = min(payment_year) OVER (PARTITION BY customernumber) AS is_first
    FROM src_payments
    GROUP BY customernumber, payment_year
)
SELECT payment_year,
       CASE WHEN is_first THEN 'new' WHEN earlier IS NULL THEN 'returned'
            WHEN paid IS NULL THEN 'lost' WHEN paid > earlier THEN 'grew'
            WHEN paid < earlier THEN 'shrank' ELSE 'steady' END AS movement,
       count(*) AS customers, sum(coalesce(paid, 0) - coalesce(earlier, 0))::DOUBLE AS revenue_change
FROM yearly
FULL JOIN (SELECT customernumber, payment_year + 1 AS payment_year, paid AS earlier FROM yearly)
    USING (customernumber, payment_year)
WHERE payment_year <= (SELECT max(payment_year) FROM yearly)
GROUP BY ALL
