-- How payment retries ended per order id.
WITH p AS (SELECT DISTINCT ON (seq) * FROM payment_events
           WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
     f AS (SELECT order_id, count(*) AS attempts, min((record_ts, seq)) AS first_attempt,
                  min((record_ts, seq)) FILTER (WHERE status = 'SUCCESS') AS first_paid
           FROM p GROUP BY order_id)
SELECT f.order_id, f.attempts,
       (SELECT count(*) FROM p q WHERE q.order_id = f.order_id AND q.status = 'FAILED'
          AND (f.first_paid IS NULL OR (q.record_ts, q.seq) < f.first_paid)) AS failures_before_success,
       (epoch_us(f.first_paid[1]) - epoch_us(f.first_attempt[1])) / 1000000.0 AS seconds_to_success,
       f.first_paid IS NOT NULL AS paid
FROM f
