-- Current orders and the money received for them, per customer.
WITH o AS (SELECT record_key AS order_key, arg_max_null(record_ts, seq) AS record_ts,
                  arg_max_null(customer_id, seq) AS customer_id, arg_max_null(amount, seq) AS amount,
                  arg_max_null(status, seq) AS status
           FROM order_events WHERE record_key IS NOT NULL GROUP BY record_key),
     p AS (SELECT payment_id, arg_max_null(order_id, seq) AS order_id, arg_max_null(amount, seq) AS amount,
                  arg_max_null(status, seq) AS status
           FROM payment_events WHERE payment_id IS NOT NULL GROUP BY payment_id),
     r AS (SELECT order_id, count(*) AS receipts, coalesce(sum(amount), 0.0) AS received
           FROM p WHERE status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id, count(*) AS orders, coalesce(sum(amount), 0.0) AS order_amount,
       coalesce(sum(received), 0.0) AS paid_amount, count(*) FILTER (receipts IS NULL) AS unpaid_orders,
       timezone('UTC', max(record_ts)) AS last_order_at
FROM o LEFT JOIN r ON o.order_key = r.order_id GROUP BY ALL
