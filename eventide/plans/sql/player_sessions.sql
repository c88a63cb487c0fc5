-- Player activity sessions split by more than five minutes of inactivity.
WITH s AS (SELECT DISTINCT ON (seq) * FROM score_events WHERE player_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(record_ts) OVER w IS NULL
                            OR record_ts - lag(record_ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_s
           FROM s WINDOW w AS (PARTITION BY player_id ORDER BY record_ts, seq)),
     n AS (SELECT *, sum(new_s) OVER (PARTITION BY player_id ORDER BY record_ts, seq) AS sid FROM g)
SELECT player_id, timezone('UTC', min(record_ts)) AS session_start, timezone('UTC', max(record_ts)) AS session_end,
       count(*) AS events, sum(score) AS total_score
FROM n GROUP BY player_id, sid
