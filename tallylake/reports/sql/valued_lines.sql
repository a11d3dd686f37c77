-- Order lines with their exact value, and orders with the sum of theirs; null without lines.
lines AS (
    SELECT *, quantityordered::DECIMAL(20) * priceeach AS value FROM src_orderdetails
),
valued_orders AS (
    SELECT *
    FROM src_orders
    LEFT JOIN (SELECT ordernumber, sum(value) AS value FROM lines GROUP BY ALL) USING (ordernumber)
)
