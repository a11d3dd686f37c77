SELECT ordernumber, customernumber, shippeddate, shippeddate + 30 AS due_date
FROM src_orders o
WHERE status <> 'Cancelled'
      AND shippeddate + 30 <= (SELECT max(paymentdate) FROM src_payments)
      AND NOT EXISTS (SELECT 1 FROM src_payments p
                      WHERE p.customernumber = o.customernumber AND p.amount > 0
                            AND p.paymentdate BETWEEN o.shippeddate AND o.shippeddate + 30)
