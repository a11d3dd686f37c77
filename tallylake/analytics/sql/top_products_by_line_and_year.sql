WITH
-- include: reports/valued_lines
,
yearly AS (
    SELECT productline, year(orderdate)::INTEGER AS order_year, productcode, sum(value) AS revenue
    FROM lines JOIN src_orders USING (ordernumber) JOIN src_products USING (productcode)
    GROUP BY ALL
)
SELECT productline, order_year, productcode, revenue::DOUBLE AS total_revenue,
       (rank() OVER (line ORDER BY revenue DESC))::INTEGER AS revenue_rank,
       if(sum(revenue) OVER line > 0, revenue::DOUBLE / (sum(revenue) OVER line)::DOUBLE, NULL)
           AS revenue_share
FROM yearly
WINDOW line AS (PARTITION BY productline, order_year)
QUALIFY revenue_rank <= 5
