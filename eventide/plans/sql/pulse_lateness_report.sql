-- Per partition and hour: timed heartbeats, fallback times and late drops.
WITH r AS (SELECT DISTINCT ON (seq) * FROM pulse_events),
     p AS (SELECT seq, src_partition, patient_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM r),
     s0 AS (SELECT *, coalesce(pu, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS et FROM p),
     s AS (SELECT *, max(et) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
                  et - (et % 60000000) AS ws
           FROM s0 WHERE et IS NOT NULL),
     f AS (SELECT src_partition, max(pu) AS fst FROM p GROUP BY src_partition),
     hr AS (SELECT patient_id, ws, count(*) AS heart_rate, max(et) AS last_us
            FROM s JOIN f USING (src_partition)
            WHERE patient_id IS NOT NULL AND NOT (ws + 75000000 <= st)
            GROUP BY patient_id, ws HAVING ws + 75000000 <= min(fst))
SELECT src_partition, make_timestamp(et - (et % 3600000000)) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE pu IS NULL) AS fallback_time,
       count(*) FILTER (WHERE patient_id IS NOT NULL AND ws + 75000000 <= st) AS late_dropped
FROM s GROUP BY src_partition, et - (et % 3600000000)
