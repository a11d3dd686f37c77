WITH paid AS (
    SELECT country, date_trunc('month', paymentdate)::TIMESTAMP AS month, sum(amount) AS amount
    FROM src_payments JOIN src_customers USING (customernumber)
    GROUP BY ALL
),
calendar AS (
    SELECT country, unnest(months) AS month
    FROM (SELECT DISTINCT country,
                 generate_series(min(month) OVER (), max(month) OVER (), INTERVAL 1 MONTH) AS months
          FROM paid)
),
monthly AS (
    SELECT country, month, coalesce(amount, 0) AS exact,
           lag(exact, 1) OVER by_month AS month_ago, lag(exact, 12) OVER by_month AS year_ago
    FROM calendar LEFT JOIN paid USING (country, month)
    WINDOW by_month AS (PARTITION BY country ORDER BY month)
)
SELECT country, strftime(month, '%Y-%m') AS year_month, exact::DOUBLE AS revenue,
       if(month_ago > 0, (exact - month_ago)::DOUBLE / month_ago::DOUBLE, NULL) AS month_growth,
       if(year_ago > 0, (exact - year_ago)::DOUBLE / year_ago::DOUBLE, NULL) AS year_growth,
       avg(exact) OVER (PARTITION BY country ORDER BY month ROWS 2 PRECEDING) AS moving_avg_3,
       (sum(exact) OVER (PARTITION BY country, year(month) ORDER BY month))::DOUBLE AS year_to_date
FROM monthly
