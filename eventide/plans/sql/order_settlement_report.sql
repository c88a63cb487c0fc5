-- Current orders against the successful current payments made for them.
WITH o AS (SELECT record_key AS order_key, arg_max_null(record_ts, seq) AS record_ts,
                  arg_max_null(customer_id, seq) AS customer_id, arg_max_null(amount, seq) AS amount,
                  arg_max_null(status, seq) AS status
           FROM order_events WHERE record_key IS NOT NULL GROUP BY record_key),
     p AS (SELECT payment_id, arg_max_null(order_id, seq) AS order_id, arg_max_null(amount, seq) AS amount,
                  arg_max_null(status, seq) AS status
           FROM payment_events WHERE payment_id IS NOT NULL GROUP BY payment_id),
     r AS (SELECT order_id, count(*) AS receipts, coalesce(sum(amount), 0.0) AS received
           FROM p WHERE status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(order_key, order_id) AS order_key, customer_id, status AS order_status, amount AS due,
       coalesce(receipts, 0) AS receipts, coalesce(received, 0.0) AS received,
       CASE WHEN order_key IS NULL THEN 'NO_ORDER' WHEN receipts IS NULL THEN 'UNPAID'
            WHEN amount IS NULL THEN 'NO_AMOUNT' WHEN abs(received - amount) < 0.005 THEN 'SETTLED'
            WHEN received < amount THEN 'UNDERPAID' ELSE 'OVERPAID' END AS outcome
FROM o FULL JOIN r ON o.order_key = r.order_id
