-- Top three games per hour from the final minute totals.
WITH r AS (SELECT DISTINCT ON (seq) * FROM game_scores),
     t AS (SELECT seq, record_key, coalesce(score, 0)::BIGINT AS points,
                  epoch_us(record_ts) AS us,
                  max(epoch_us(record_ts)) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
           FROM r),
     k AS (SELECT *, us - (us % 60000000) AS ws FROM t
           WHERE record_key IS NOT NULL AND NOT (us - (us % 60000000) + 60000000 + 20000000 <= st)),
     f AS (SELECT record_key AS game_key, ws, sum(points) AS total FROM k
           WHERE ws + 80000000 <= (SELECT max(epoch_us(record_ts)) FROM game_scores)
           GROUP BY record_key, ws),
     h AS (SELECT ws - (ws % 3600000000) AS hs, game_key, sum(total)::BIGINT AS hour_total
           FROM f GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY hs ORDER BY hour_total DESC, game_key ASC) AS rank
                FROM h)
SELECT make_timestamp(hs) AS hour_start, CAST(rank AS INTEGER) AS rank, game_key, hour_total
FROM ranked WHERE rank <= 3
