WITH RECURSIVE
-- include: analytics/superiors
,
sales AS (
    SELECT salesrepemployeenumber AS member, sum(amount) AS paid
    FROM src_payments JOIN src_customers USING (customernumber)
    GROUP BY ALL
)
SELECT employeenumber, coalesce(sum(paid) FILTER (member = employeenumber), 0)::DOUBLE AS own_sales,
       count(*) AS team_size, coalesce(sum(paid), 0)::DOUBLE AS team_sales
FROM superiors LEFT JOIN sales USING (member)
GROUP BY employeenumber
