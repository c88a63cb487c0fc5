-- Minutes with late records: the published total and the total of all records.
WITH r AS (SELECT DISTINCT ON (seq) * FROM game_scores),
     t AS (SELECT record_key AS game_key, coalesce(score, 0) AS score, epoch_us(record_ts) AS us,
                  max(epoch_us(record_ts)) OVER (PARTITION BY src_partition ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
           FROM r),
     w AS (SELECT *, us - (us % 60000000) AS ws FROM t WHERE game_key IS NOT NULL),
     l AS (SELECT *, ws + 80000000 <= st AS late FROM w)
SELECT game_key || '@' || (ws // 1000) AS window_key, game_key, make_timestamp(ws) AS window_start,
       sum(score) FILTER (NOT late) AS published_total, count(*) FILTER (late) AS late_records,
       sum(score) AS corrected_total
FROM l GROUP BY game_key, ws HAVING count(*) FILTER (late) > 0
