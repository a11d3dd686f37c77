WITH
-- include: reports/valued_lines
,
accounts AS (
    SELECT customernumber, c.customernumber IS NOT NULL AS known_customer, creditlimit,
           coalesce(ordered, 0) AS ordered, coalesce(paid, 0) AS paid
    FROM src_customers c
    FULL JOIN (SELECT customernumber, sum(value) FILTER (status <> 'Cancelled') AS ordered
               FROM valued_orders GROUP BY ALL) USING (customernumber)
    FULL JOIN (SELECT customernumber, sum(amount) AS paid
               FROM src_payments GROUP BY ALL) USING (customernumber)
)
SELECT customernumber, known_customer, ordered::DOUBLE AS ordered_value, paid::DOUBLE AS paid_total,
       (ordered - paid)::DOUBLE AS balance, creditlimit::DOUBLE AS creditlimit,
       ordered - paid > creditlimit AS over_limit
FROM accounts
