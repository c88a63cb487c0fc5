-- Orders with payments within 10 minutes either way; earlier payments flagged.
WITH o AS (SELECT DISTINCT ON (seq) seq AS order_seq, record_key AS order_key, record_ts AS order_ts,
                  customer_id, amount AS order_amount, status AS order_status
           FROM order_events WHERE record_key IS NOT NULL),
     p AS (SELECT DISTINCT ON (seq) seq AS payment_seq, order_id AS payment_order_id,
                  record_ts AS payment_ts, payment_id, amount AS payment_amount,
                  status AS payment_status, method
           FROM payment_events WHERE payment_id IS NOT NULL AND order_id IS NOT NULL)
SELECT order_seq, payment_seq, order_key, timezone('UTC', order_ts) AS order_ts,
       timezone('UTC', payment_ts) AS payment_ts,
       CASE WHEN payment_seq IS NULL THEN 'PENDING_PAYMENT'
            WHEN payment_ts < order_ts THEN 'FRAUD_SUSPECTED' ELSE 'VALID_PAYMENT' END AS label
FROM o LEFT JOIN p ON o.order_key = p.payment_order_id
     AND p.payment_ts BETWEEN o.order_ts - INTERVAL 10 MINUTE AND o.order_ts + INTERVAL 10 MINUTE
