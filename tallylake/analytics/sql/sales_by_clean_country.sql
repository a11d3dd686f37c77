SELECT lower(trim(country, ' ')) AS country_key, count(DISTINCT country) AS spellings,
       sum(amount)::DOUBLE AS total_sales
FROM src_payments JOIN src_customers USING (customernumber)
GROUP BY country_key
