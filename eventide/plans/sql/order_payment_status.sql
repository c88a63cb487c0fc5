-- Orders left-joined to payments made 0 to 10 minutes after them.
WITH o AS (SELECT DISTINCT ON (seq) seq AS order_seq, record_key AS order_key, record_ts AS order_ts,
                  customer_id, amount AS order_amount, status AS order_status
           FROM order_events WHERE record_key IS NOT NULL),
     p AS (SELECT DISTINCT ON (seq) seq AS payment_seq, order_id AS payment_order_id,
                  record_ts AS payment_ts, payment_id, amount AS payment_amount,
                  status AS payment_status, method
           FROM payment_events WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
     m AS (SELECT * FROM o LEFT JOIN p ON o.order_key = p.payment_order_id
           AND p.payment_ts BETWEEN o.order_ts AND o.order_ts + INTERVAL 10 MINUTE)
SELECT order_seq, order_key AS order_id, customer_id, order_amount, order_status, payment_seq,
       payment_id, payment_amount, payment_status, method, CASE WHEN payment_status = 'SUCCESS' THEN 'PAYMENT_PAID' WHEN payment_status = 'FAILED' THEN 'PAYMENT_FAILED' ELSE 'PENDING_PAYMENT' END AS join_status
FROM m
