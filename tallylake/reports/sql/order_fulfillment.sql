SELECT *, (shippeddate - orderdate)::INTEGER AS fulfillment_days
FROM src_orders
