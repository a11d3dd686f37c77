WITH placed AS (
    SELECT o.territory, o.officecode, year(paymentdate)::INTEGER AS payment_year, customernumber, amount
    FROM src_payments
    LEFT JOIN src_customers c USING (customernumber)
    LEFT JOIN src_employees e ON e.employeenumber = c.salesrepemployeenumber
    LEFT JOIN src_offices o ON o.officecode = e.officecode
)
SELECT (grouping(territory) + grouping(officecode) + grouping(payment_year))::INTEGER AS rollup_level,
       territory, officecode, payment_year, count(*) AS payment_count,
       count(DISTINCT customernumber) AS paying_customers, sum(amount)::DOUBLE AS total_sales
FROM placed
GROUP BY ROLLUP (territory, officecode, payment_year)
HAVING count(*) > 0
