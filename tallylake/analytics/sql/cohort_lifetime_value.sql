WITH paid AS (
    SELECT customernumber, amount, paymentdate,
           date_trunc('month', min(paymentdate) OVER (PARTITION BY customernumber)) AS cohort,
           date_diff('month', cohort, paymentdate) AS months_since
    FROM src_payments
),
calendar AS (
    SELECT cohort, cohort_size, unnest(generate_series(0, date_diff('month', cohort, today))) AS months_since
    FROM (SELECT cohort, count(DISTINCT customernumber) AS cohort_size,
                 max(max(paymentdate)) OVER () AS today
          FROM paid
          GROUP BY cohort)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT customernumber) AS active_customers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       active_customers / cohort_size AS retention,
       (sum(sum(amount)) OVER (PARTITION BY cohort ORDER BY months_since))::DOUBLE / cohort_size
           AS cumulative_value
FROM calendar LEFT JOIN paid USING (cohort, months_since)
GROUP BY cohort, months_since, cohort_size
