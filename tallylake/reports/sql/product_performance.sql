WITH
-- include: reports/valued_lines
SELECT productcode, productname, sum(value)::DOUBLE AS total_revenue
FROM lines JOIN src_products USING (productcode)
GROUP BY productcode, productname
