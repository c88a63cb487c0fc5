-- Players by the day they started, and how many of them were active on each later day.
WITH d AS (SELECT DISTINCT player_id, CAST(timezone('UTC', record_ts) AS DATE) AS day
           FROM score_events WHERE player_id IS NOT NULL),
     c AS (SELECT player_id, min(day) AS cohort_day FROM d GROUP BY player_id),
     n AS (SELECT cohort_day, count(*) AS players FROM c GROUP BY cohort_day),
     g AS (SELECT *, unnest(range(0, (SELECT max(day) FROM d) - cohort_day + 1)) AS day_offset FROM n),
     a AS (SELECT cohort_day, day - cohort_day AS day_offset, count(*) AS active FROM c JOIN d USING (player_id) GROUP BY ALL)
SELECT cohort_day, CAST(day_offset AS INTEGER) AS day_offset, players, coalesce(active, 0) AS active,
       coalesce(active, 0) / players AS retention
FROM g LEFT JOIN a USING (cohort_day, day_offset)
