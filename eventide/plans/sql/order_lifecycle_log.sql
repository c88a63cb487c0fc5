-- Orders and valid payments of an order key in time order, with the latest status of each.
WITH o AS (SELECT DISTINCT ON (seq) record_key AS order_key, 'order' AS source, seq, record_ts, status
           FROM order_events WHERE record_key IS NOT NULL),
     p AS (SELECT DISTINCT ON (seq) order_id AS order_key, 'payment' AS source, seq, record_ts, status
           FROM payment_events WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
     e AS (SELECT * FROM o UNION ALL SELECT * FROM p),
     n AS (SELECT *, row_number() OVER w AS step,
                  count(*) FILTER (source = 'order') OVER w AS orders,
                  count(*) FILTER (source = 'payment') OVER w AS payments
           FROM e WINDOW w AS (PARTITION BY order_key ORDER BY record_ts, source, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     so AS (SELECT order_key, orders, status FROM n WHERE source = 'order'),
     sp AS (SELECT order_key, payments, status FROM n WHERE source = 'payment')
SELECT n.order_key, n.step, n.source, n.seq, timezone('UTC', n.record_ts) AS event_ts,
       so.status AS order_status, sp.status AS payment_status
FROM n LEFT JOIN so USING (order_key, orders) LEFT JOIN sp USING (order_key, payments)
