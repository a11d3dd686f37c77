WITH demand AS (
    SELECT productcode, quantityordered AS units, status, orderdate,
           orderdate > (SELECT max(orderdate) FROM src_orders) - 365 AS in_last_year
    FROM src_orderdetails JOIN src_orders USING (ordernumber)
)
SELECT productcode, quantityinstock,
       coalesce(sum(units) FILTER (status IN ('In Process', 'On Hold')), 0)::BIGINT AS open_units,
       coalesce(sum(units) FILTER (status <> 'Cancelled' AND in_last_year), 0)::BIGINT AS recent_units,
       greatest(open_units - quantityinstock, 0) AS shortfall,
       if(recent_units > 0, 365 * quantityinstock::DOUBLE / recent_units, NULL) AS days_of_cover,
       max(orderdate) AS last_ordered
FROM src_products LEFT JOIN demand USING (productcode)
GROUP BY productcode, quantityinstock
