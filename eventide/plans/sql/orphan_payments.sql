-- Valid payments that no earlier order explains.
WITH o AS (SELECT DISTINCT ON (seq) seq AS order_seq, record_key AS order_key, record_ts AS order_ts,
                  customer_id, amount AS order_amount, status AS order_status
           FROM order_events WHERE record_key IS NOT NULL),
     p AS (SELECT DISTINCT ON (seq) seq AS payment_seq, order_id AS payment_order_id,
                  record_ts AS payment_ts, payment_id, amount AS payment_amount,
                  status AS payment_status, method
           FROM payment_events WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
     f AS (SELECT order_key, min(order_ts) AS first_ts FROM o GROUP BY order_key)
SELECT payment_seq, payment_id, payment_order_id AS order_id, timezone('UTC', payment_ts) AS payment_ts,
       payment_status AS status,
       CASE WHEN f.order_key IS NULL THEN 'unknown_order' ELSE 'precedes_order' END AS reason
FROM p LEFT JOIN f ON p.payment_order_id = f.order_key
WHERE f.order_key IS NULL OR f.first_ts >= p.payment_ts
