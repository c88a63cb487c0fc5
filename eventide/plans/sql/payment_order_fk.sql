-- Current payments joined to current orders through the order id.
WITH ot AS (SELECT record_key AS order_key, arg_max_null(status, seq) AS status, arg_max_null(amount, seq) AS amount,
                   arg_max_null(customer_id, seq) AS customer_id
            FROM (SELECT DISTINCT ON (seq) * FROM order_events WHERE record_key IS NOT NULL)
            GROUP BY record_key),
     pt AS (SELECT payment_id, arg_max_null(order_id, seq) AS order_id, arg_max_null(status, seq) AS status,
                   arg_max_null(method, seq) AS method
            FROM (SELECT DISTINCT ON (seq) * FROM payment_events WHERE payment_id IS NOT NULL)
            GROUP BY payment_id)
SELECT pt.payment_id, pt.order_id, pt.status AS payment_status, pt.method,
       ot.status AS order_status, ot.customer_id
FROM pt JOIN ot ON pt.order_id = ot.order_key
