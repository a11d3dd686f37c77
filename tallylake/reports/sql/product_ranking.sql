WITH
-- include: reports/valued_lines
SELECT productcode, productname, sum(value)::DOUBLE AS total_revenue,
       (rank() OVER (ORDER BY sum(value) DESC))::INTEGER AS revenue_rank
FROM lines JOIN src_products USING (productcode)
GROUP BY productcode, productname
