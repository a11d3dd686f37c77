WITH
-- include: sources/typed_payments
SELECT record_id, paid_at AT TIME ZONE 'UTC' AS paid_at
FROM typed_payments
