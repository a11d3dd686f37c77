WITH
-- include: reports/valued_lines
,
running AS (
    SELECT productcode, revenue, sum(revenue) OVER () AS overall,
           sum(revenue) OVER (ORDER BY revenue DESC, productcode) AS so_far
    FROM (SELECT productcode, sum(value) AS revenue
          FROM lines JOIN src_products USING (productcode)
          GROUP BY productcode)
    WHERE revenue > 0
)
SELECT productcode, revenue::DOUBLE AS total_revenue, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM running
