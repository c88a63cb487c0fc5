-- Daily top three distinct scores per product.
WITH s AS (SELECT DISTINCT ON (seq) * FROM score_events
           WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL),
     d AS (SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, product_id, score,
                  arg_min_null(player_id, seq) AS player_id, min(seq) AS seq
           FROM s GROUP BY 1, 2, 3)
SELECT day, product_id, CAST(row_number() OVER (PARTITION BY day, product_id ORDER BY score DESC) AS INTEGER) AS rank,
       player_id, score, seq
FROM d QUALIFY row_number() OVER (PARTITION BY day, product_id ORDER BY score DESC) <= 3
