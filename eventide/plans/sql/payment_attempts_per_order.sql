-- Payment attempts per order by outcome, with the last outcome.
WITH p AS (SELECT DISTINCT ON (seq) * FROM payment_events
           WHERE payment_id IS NOT NULL AND order_id IS NOT NULL)
SELECT order_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')) AS other,
       timezone('UTC', min(record_ts)) AS first_attempt_at, timezone('UTC', max(record_ts)) AS last_attempt_at,
       arg_max_null(status, (record_ts, seq)) AS last_status
FROM p GROUP BY order_id
