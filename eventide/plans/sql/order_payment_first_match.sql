-- Each order with the first valid payment stamped strictly after it.
WITH o AS (SELECT DISTINCT ON (seq) seq AS order_seq, record_key AS order_key, record_ts AS order_ts,
                  customer_id, amount AS order_amount, status AS order_status
           FROM order_events WHERE record_key IS NOT NULL),
     p AS (SELECT DISTINCT ON (seq) seq AS payment_seq, order_id AS payment_order_id,
                  record_ts AS payment_ts, payment_id, amount AS payment_amount,
                  status AS payment_status, method
           FROM payment_events WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
     c AS (SELECT o.order_seq, arg_min_null(p.payment_seq, (p.payment_ts, p.payment_seq)) AS payment_seq,
                  min(p.payment_ts) AS payment_ts
           FROM o JOIN p ON o.order_key = p.payment_order_id AND p.payment_ts > o.order_ts
           GROUP BY o.order_seq)
SELECT o.order_seq, o.order_key, timezone('UTC', o.order_ts) AS order_ts, c.payment_seq,
       timezone('UTC', c.payment_ts) AS payment_ts,
       CASE WHEN c.payment_seq IS NULL THEN 'ABANDONED' ELSE 'MATCHED' END AS status
FROM o LEFT JOIN c USING (order_seq)
