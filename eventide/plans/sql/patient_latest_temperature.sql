-- Each patient's latest temperature reading by arrival.
WITH r AS (SELECT DISTINCT ON (seq) * FROM body_temps WHERE patient_id IS NOT NULL)
SELECT patient_id, arg_max_null(seq, seq) AS seq,
       make_timestamp(arg_max_null(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z') THEN epoch_us(date_trunc('millisecond', try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP))) END, seq)) AS reading_time,
       arg_max_null(temperature, seq) AS temperature, arg_max_null(unit, seq) AS unit
FROM r GROUP BY patient_id
