WITH credited AS (
    SELECT paymentdate, amount, country
    FROM src_payments JOIN customer_loads USING (customernumber)
    QUALIFY row_number() OVER (
        PARTITION BY customernumber, checknumber
        ORDER BY if((ingest_ts AT TIME ZONE 'UTC')::DATE <= paymentdate, ingest_ts, NULL) DESC NULLS LAST,
                 ingest_ts) = 1
)
SELECT year(paymentdate)::INTEGER AS payment_year, country,
       count(*) AS payment_count, sum(amount)::DOUBLE AS total_sales
FROM credited
GROUP BY ALL
