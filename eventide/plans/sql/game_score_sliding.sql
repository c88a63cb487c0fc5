-- Per record: its game's count, total and mean in [t, t + 60 s].
WITH r AS (SELECT DISTINCT ON (seq) seq, record_key, epoch_us(record_ts) AS us,
                  coalesce(score, 0)::BIGINT AS points
           FROM game_scores WHERE record_key IS NOT NULL)
SELECT a.seq, a.record_key AS game_key, make_timestamp(a.us) AS window_start,
       make_timestamp(a.us + 60000000) AS window_end,
       count(*) AS events, sum(b.points)::BIGINT AS total_score,
       sum(b.points) / count(*) AS avg_score
FROM r a JOIN r b ON a.record_key = b.record_key AND b.us BETWEEN a.us AND a.us + 60000000
GROUP BY a.seq, a.record_key, a.us
