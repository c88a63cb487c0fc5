-- Records rejected as too late by the one-minute windows.
WITH r AS (SELECT DISTINCT ON (seq) * FROM game_scores),
     t AS (SELECT seq, record_key, record_ts, epoch_us(record_ts) AS us,
                  max(epoch_us(record_ts)) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
           FROM r)
SELECT seq, record_key AS game_key, timezone('UTC', record_ts) AS record_ts,
       make_timestamp(us - (us % 60000000)) AS window_start, make_timestamp(st) AS stream_time
FROM t
WHERE record_key IS NOT NULL AND us - (us % 60000000) + 60000000 + 20000000 <= st
