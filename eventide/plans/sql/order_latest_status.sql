-- Latest record per order key.
WITH r AS (SELECT DISTINCT ON (seq) * FROM order_events WHERE record_key IS NOT NULL)
SELECT record_key AS order_key, max(seq) AS seq, timezone('UTC', arg_max_null(record_ts, seq)) AS record_ts,
       arg_max_null(customer_id, seq) AS customer_id, arg_max_null(amount, seq) AS amount,
       arg_max_null(status, seq) AS status, count(*) AS events
FROM r GROUP BY record_key
