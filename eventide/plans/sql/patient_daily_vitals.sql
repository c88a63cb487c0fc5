-- Per patient and day: minutes, peak rate, readings, peak temperature, alerts.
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
     t0 AS (SELECT DISTINCT ON (seq) * FROM body_temps),
     tp AS (SELECT seq, src_partition, patient_id, temperature, unit, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END AS pu FROM t0),
     ts AS (SELECT *, coalesce(pu, max(pu) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS et FROM tp),
     alerts AS (SELECT hr.patient_id, hr.ws, hr.heart_rate, ts.seq AS temp_seq, ts.et, ts.temperature, ts.unit
                FROM hr JOIN ts ON hr.patient_id = ts.patient_id
                WHERE hr.heart_rate >= 100 AND ts.temperature > 100.4 AND ts.et IS NOT NULL
                  AND ts.et BETWEEN hr.last_us - 60000000 AND hr.last_us + 60000000),
     parts AS (
       SELECT patient_id, CAST(make_timestamp(ws) AS DATE) AS day, 1 AS m, heart_rate AS hrv,
              0 AS rd, NULL::DOUBLE AS tv, 0 AS a FROM hr
       UNION ALL
       SELECT patient_id, CAST(make_timestamp(pu) AS DATE), 0, NULL, 1, temperature, 0
       FROM tp WHERE patient_id IS NOT NULL AND pu IS NOT NULL
       UNION ALL
       SELECT patient_id, CAST(make_timestamp(ws) AS DATE), 0, NULL, 0, NULL, 1 FROM alerts)
SELECT patient_id, day, sum(m)::BIGINT AS minutes, max(hrv) AS max_heart_rate,
       sum(rd)::BIGINT AS readings, max(tv) AS max_temperature, sum(a)::BIGINT AS alerts
FROM parts GROUP BY patient_id, day
