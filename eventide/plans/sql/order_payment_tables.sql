-- Current order table left-joined to the current payment-by-order table.
WITH ot AS (SELECT record_key AS order_key, arg_max_null(status, seq) AS status, arg_max_null(amount, seq) AS amount,
                   arg_max_null(customer_id, seq) AS customer_id
            FROM (SELECT DISTINCT ON (seq) * FROM order_events WHERE record_key IS NOT NULL)
            GROUP BY record_key),
     pt AS (SELECT order_id, arg_max_null(payment_id, seq) AS payment_id, arg_max_null(status, seq) AS payment_status
            FROM (SELECT DISTINCT ON (seq) * FROM payment_events
                  WHERE payment_id IS NOT NULL AND order_id IS NOT NULL)
            GROUP BY order_id)
SELECT order_key, status AS order_status, amount AS order_amount, payment_id, payment_status
FROM ot LEFT JOIN pt ON ot.order_key = pt.order_id
