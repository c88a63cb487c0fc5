-- Customer summary after every order record.
WITH r AS (SELECT DISTINCT ON (seq) seq, coalesce(customer_id, 'UNKNOWN') AS customer_id,
                  CASE WHEN status = 'COMPLETED' THEN coalesce(amount, 0.0) END AS completed
           FROM order_events),
     w AS (SELECT seq, customer_id,
                  coalesce(sum(completed) OVER (PARTITION BY customer_id ORDER BY seq), 0.0) AS t,
                  count(*) OVER (PARTITION BY customer_id ORDER BY seq) AS n
           FROM r)
SELECT seq, customer_id, t AS total_amount, CAST(n AS INTEGER) AS order_count, t / n AS avg_order_value
FROM w
