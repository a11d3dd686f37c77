-- The delivered payment records, typed, with null for whatever is missing or junk.
cells AS (
    SELECT DISTINCT unnest([customernumber, paymentdate, amount]) AS text FROM landing_payments
),
-- include: sources/typed_cells
,
typed_payments AS (
    SELECT record_id, landed_at, customer.whole AS customernumber, checknumber,
           paid.instant AS paid_at, paid.instant::DATE AS paymentdate, sum.number AS amount
    FROM landing_payments landed
    LEFT JOIN typed_cells customer ON customer.text = landed.customernumber
    LEFT JOIN typed_cells paid ON paid.text = landed.paymentdate
    LEFT JOIN typed_cells sum ON sum.text = landed.amount
)
