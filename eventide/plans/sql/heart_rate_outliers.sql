-- Minutes more than three standard deviations from the patient's mean rate.
WITH r AS (SELECT DISTINCT ON (seq) * FROM pulse_events),
     p AS (SELECT seq, src_partition, patient_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM r),
     s0 AS (SELECT *, coalesce(pu, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS et FROM p),
     s AS (SELECT *, max(et) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
                  et - (et % 60000000) AS ws
           FROM s0 WHERE et IS NOT NULL),
     f AS (SELECT patient_id, min(fst) AS fst
           FROM (SELECT DISTINCT patient_id, src_partition FROM s WHERE patient_id IS NOT NULL)
           JOIN (SELECT src_partition, max(pu) AS fst FROM p GROUP BY src_partition) USING (src_partition)
           GROUP BY patient_id),
     hr AS (SELECT patient_id, ws, count(*) AS heart_rate, max(et) AS last_us
            FROM s JOIN f USING (patient_id)
            WHERE patient_id IS NOT NULL AND NOT (ws + 75000000 <= st)
            GROUP BY patient_id, ws HAVING ws + 75000000 <= min(fst)),
     z AS (SELECT *, (heart_rate - avg(heart_rate) OVER (PARTITION BY patient_id))
                     / nullif(stddev_pop(heart_rate) OVER (PARTITION BY patient_id), 0) AS z
           FROM hr)
SELECT patient_id, make_timestamp(ws) AS window_start, heart_rate, z,
       coalesce(abs(z) > 3, false) AS outlier
FROM z
