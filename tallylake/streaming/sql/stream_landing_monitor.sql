WITH
-- include: sources/typed_payments
,
windowed AS (
    SELECT *, landed_at AT TIME ZONE 'UTC' AS landed_utc, unnest([0, 6, 12, 18]) AS hours_back
    FROM typed_payments
)
SELECT (time_bucket(INTERVAL 6 HOUR, landed_utc) - to_hours(hours_back)) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS record_count,
       count(*) - count(customernumber) AS bad_customers,
       count(*) - count(amount) AS bad_amounts,
       count(*) - count(paymentdate) AS bad_dates,
       count(*) FILTER (landed_utc::DATE - paymentdate > 7) AS late_payments
FROM windowed
GROUP BY window_start
