-- For each order record and each status that it touches, a recount of the orders current then.
WITH r AS (SELECT DISTINCT ON (seq) seq, record_key, coalesce(status, 'UNKNOWN') AS status,
                  coalesce(amount, 0) AS amount
           FROM order_events WHERE record_key IS NOT NULL),
     v AS (SELECT *, lead(seq) OVER w AS replaced, lag(status) OVER w AS old
           FROM r WINDOW w AS (PARTITION BY record_key ORDER BY seq)),
     t AS (SELECT seq, status FROM v UNION SELECT seq, old FROM v WHERE old IS NOT NULL)
SELECT t.seq, t.status, count(v.seq) AS orders, coalesce(round(sum(v.amount), 6), 0.0) AS amount
FROM t LEFT JOIN v ON v.status = t.status AND v.seq <= t.seq AND (v.replaced IS NULL OR v.replaced > t.seq)
GROUP BY t.seq, t.status
