WITH
-- include: reports/valued_lines
,
settled AS (
    SELECT customernumber, (SELECT max(orderdate) FROM src_orders) - orderdate AS age,
           least(value, sum(value) OVER oldest_first - greatest(coalesce(paid, 0), 0)) AS unpaid
    FROM valued_orders
    LEFT JOIN (SELECT customernumber, sum(amount) AS paid FROM src_payments GROUP BY ALL)
        USING (customernumber)
    WHERE value > 0 AND status <> 'Cancelled'
    WINDOW oldest_first AS (PARTITION BY customernumber ORDER BY orderdate, ordernumber)
)
SELECT customernumber,
       sum(if(age <= 30, unpaid, 0))::DOUBLE AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DOUBLE AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DOUBLE AS due_61_90,
       sum(if(age > 90, unpaid, 0))::DOUBLE AS due_over_90,
       sum(unpaid)::DOUBLE AS total_due
FROM settled
WHERE unpaid > 0
GROUP BY customernumber
