-- Payments split into valid (re-keyed by order id) and rejected with a reason.
WITH r AS (SELECT DISTINCT ON (seq) * FROM payment_events),
     c AS (SELECT seq, record_key, order_id,
                  CASE WHEN payment_id IS NULL AND order_id IS NULL AND amount IS NULL
                            AND status IS NULL AND method IS NULL THEN 'null_payload'
                       WHEN order_id IS NULL THEN 'missing_order_id' END AS reason
           FROM r)
SELECT seq, record_key, CASE WHEN reason IS NULL THEN order_id END AS new_key,
       reason IS NULL AS valid, reason
FROM c
