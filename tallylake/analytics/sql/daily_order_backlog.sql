WITH
-- include: reports/valued_lines
,
calendar AS (
    SELECT unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM src_orders
),
waiting AS (
    SELECT *, coalesce(shippeddate, DATE 'infinity') AS until FROM valued_orders WHERE status <> 'Cancelled'
)
SELECT backlog_date, count(ordernumber) AS open_orders,
       count(*) FILTER (requireddate < backlog_date) AS overdue_orders,
       coalesce(sum(value), 0)::DOUBLE AS open_value
FROM calendar LEFT JOIN waiting ON orderdate <= backlog_date AND backlog_date < until
GROUP BY backlog_date
