WITH
-- include: sources/typed_payments
,
changes AS (
    SELECT *
    FROM typed_payments
    WHERE customernumber IS NOT NULL AND checknumber <> '' AND paymentdate IS NOT NULL
          AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customernumber, checknumber ORDER BY landed_at DESC, record_id DESC) = 1
),
states (merged, paymentdate, amount) AS (
    SELECT false, paymentdate, amount::DOUBLE FROM src_payments
    UNION ALL
    SELECT true, paymentdate, amount::DOUBLE
    FROM src_payments ANTI JOIN changes USING (customernumber, checknumber)
    UNION ALL
    SELECT true, paymentdate, amount FROM changes
)
SELECT strftime(paymentdate, '%Y-%m') AS year_month,
       count(*) FILTER (NOT merged) AS payments_before,
       count(*) FILTER (merged) AS payments_after,
       coalesce(fsum(amount) FILTER (NOT merged), 0) AS revenue_before,
       -- Huge amounts are summed apart, lest they swallow the others before they cancel.
       fsum(if(merged AND abs(amount) < 1e13, amount, 0))
           + fsum(if(merged AND abs(amount) >= 1e13, amount, 0)) AS revenue_after
FROM states
GROUP BY year_month
