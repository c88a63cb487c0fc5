-- Per customer: completed revenue, all orders, revenue per order.
WITH r AS (SELECT DISTINCT ON (seq) seq, coalesce(customer_id, 'UNKNOWN') AS customer_id,
                  CASE WHEN status = 'COMPLETED' THEN coalesce(amount, 0.0) END AS completed
           FROM order_events)
SELECT customer_id, coalesce(sum(completed), 0.0) AS total_amount, CAST(count(*) AS INTEGER) AS order_count,
       coalesce(sum(completed), 0.0) / count(*) AS avg_order_value
FROM r GROUP BY customer_id
