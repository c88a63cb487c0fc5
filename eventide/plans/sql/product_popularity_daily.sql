-- Products of each UTC day by distinct players, then by score events.
WITH s AS (SELECT DISTINCT ON (seq) * FROM score_events WHERE product_id IS NOT NULL),
     d AS (SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, product_id,
                  count(DISTINCT player_id) AS players, count(*) AS events
           FROM s GROUP BY 1, 2)
SELECT day, product_id, players, events,
       CAST(rank() OVER (PARTITION BY day ORDER BY players DESC, events DESC) AS INTEGER) AS rank
FROM d
