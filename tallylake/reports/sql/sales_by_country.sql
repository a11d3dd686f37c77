SELECT country, sum(amount)::DOUBLE AS total_sales
FROM src_payments JOIN src_customers USING (customernumber)
GROUP BY country
