-- Heartbeats in 5-minute windows starting every minute.
WITH r AS (SELECT DISTINCT ON (seq) * FROM pulse_events),
     p AS (SELECT seq, src_partition, patient_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM r),
     s AS (SELECT *, coalesce(pu, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS et FROM p),
     b AS (SELECT patient_id, et - (et % 60000000) - k * 60000000 AS ws
           FROM (SELECT patient_id, et, unnest(generate_series(0, 4)) AS k FROM s
                 WHERE et IS NOT NULL AND patient_id IS NOT NULL))
SELECT patient_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) AS beats, count(*) / 5.0 AS avg_bpm
FROM b GROUP BY patient_id, ws
