-- Per player and product: plays, best score and when it was first reached.
WITH s AS (SELECT DISTINCT ON (seq) * FROM score_events
           WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL)
SELECT player_id, product_id, count(*) AS events, max(score) AS best_score,
       timezone('UTC', arg_min_null(record_ts, (-score, record_ts))) AS first_best_at
FROM s GROUP BY player_id, product_id
