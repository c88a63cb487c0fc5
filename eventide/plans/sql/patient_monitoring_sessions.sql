-- Heartbeat sessions per patient, split by more than five minutes without a beat.
WITH r AS (SELECT DISTINCT ON (seq) * FROM pulse_events),
     p AS (SELECT seq, src_partition, patient_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM r),
     s AS (SELECT *, coalesce(pu, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS et FROM p),
     b AS (SELECT patient_id, et FROM s WHERE et IS NOT NULL AND patient_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > 300000000
                          THEN 1 ELSE 0 END AS new_s
           FROM b WINDOW w AS (PARTITION BY patient_id ORDER BY et)),
     n AS (SELECT *, sum(new_s) OVER (PARTITION BY patient_id ORDER BY et
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
     a AS (SELECT patient_id, min(et) AS s0, max(et) AS s1, count(*) AS beats FROM n GROUP BY patient_id, sid)
SELECT patient_id, make_timestamp(s0) AS session_start, make_timestamp(s1) AS session_end, beats,
       CASE WHEN s1 > s0 THEN beats * 60000000.0 / (s1 - s0) END AS beats_per_minute
FROM a
