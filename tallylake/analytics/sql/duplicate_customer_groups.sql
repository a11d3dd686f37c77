WITH RECURSIVE accounts AS (
    SELECT customernumber AS id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(trim(customername, ' ')) AS name, lower(trim(city, ' ')) AS city
    FROM src_customers
),
links AS (
    SELECT a.id AS a, b.id AS b FROM accounts a JOIN accounts b USING (digits)
    WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
    UNION ALL
    SELECT a.id, b.id FROM accounts a JOIN accounts b USING (name, city)
    WHERE name <> '' AND city <> ''
),
reached (customernumber, other) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT customernumber, b FROM reached JOIN links ON a = other
)
SELECT customernumber, group_id, count(*) OVER firm AS group_size,
       coalesce(sum(paid) OVER firm, 0)::DOUBLE AS group_lifetime_value
FROM (SELECT customernumber, min(other) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customernumber, sum(amount) AS paid FROM src_payments GROUP BY ALL) USING (customernumber)
WINDOW firm AS (PARTITION BY group_id)
