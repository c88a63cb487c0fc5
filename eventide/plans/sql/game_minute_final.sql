-- Closed one-minute windows only.
WITH r AS (SELECT DISTINCT ON (seq) * FROM game_scores),
     t AS (SELECT seq, record_key, coalesce(score, 0)::BIGINT AS points,
                  epoch_us(record_ts) AS us,
                  max(epoch_us(record_ts)) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
           FROM r),
     k AS (SELECT *, us - (us % 60000000) AS ws FROM t
           WHERE record_key IS NOT NULL AND NOT (us - (us % 60000000) + 60000000 + 20000000 <= st))
SELECT record_key || '@' || CAST(ws // 1000 AS VARCHAR) AS window_key, record_key AS game_key,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       sum(points)::BIGINT AS total_score
FROM k
WHERE ws + 60000000 + 20000000 <= (SELECT max(epoch_us(record_ts)) FROM game_scores)
GROUP BY record_key, ws
