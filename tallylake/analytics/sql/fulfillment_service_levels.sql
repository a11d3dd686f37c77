WITH yearly AS (
    SELECT country, year(orderdate)::INTEGER AS order_year, count(*) AS order_count,
           count(shippeddate) AS shipped_orders,
           count(*) FILTER (shippeddate > requireddate) AS late_orders,
           list_sort(list((shippeddate - orderdate)::INTEGER) FILTER (shippeddate IS NOT NULL)) AS days
    FROM src_orders JOIN src_customers USING (customernumber)
    GROUP BY ALL
)
SELECT * EXCLUDE (days),
       (shipped_orders - late_orders) / nullif(shipped_orders, 0) AS on_time_rate,
       list_avg(days) AS avg_days,
       days[ceil(0.5 * shipped_orders)::BIGINT] AS median_days,
       days[ceil(0.9 * shipped_orders)::BIGINT] AS p90_days
FROM yearly
