-- Heartbeat event time from the payload, else the partition's earlier stream time.
WITH r AS (SELECT DISTINCT ON (seq) * FROM pulse_events),
     p AS (SELECT seq, src_partition, patient_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM r),
     s AS (SELECT *, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
SELECT seq, patient_id, make_timestamp(coalesce(pu, prior)) AS event_time,
       CASE WHEN pu IS NOT NULL THEN 'payload' ELSE 'stream_time' END AS time_source
FROM s WHERE coalesce(pu, prior) IS NOT NULL
