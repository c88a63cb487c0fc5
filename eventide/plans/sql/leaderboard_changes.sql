-- Scores that enter the top three of their product on arrival, and what they push out.
WITH pr AS (SELECT DISTINCT ON (seq) * FROM players),
     pj AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM pr),
     po AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM pj),
     pd AS (SELECT seq, record_ts, record_key, value IS NULL AS is_tombstone,
                   value IS NOT NULL AND obj IS NULL AS decode_error,
                   CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
                             OR (json_type(obj, '$.id') = 'VARCHAR'
                                 AND regexp_full_match(json_extract_string(obj, '$.id'), '[0-9]+'))
                        THEN TRY_CAST(json_extract_string(obj, '$.id') AS BIGINT) END AS id,
                   json_extract_string(obj, '$.name') AS name
            FROM po),
     ch AS (SELECT * FROM pd WHERE is_tombstone OR NOT decode_error),
     pl AS (SELECT line_no, CASE WHEN strpos(line, '|') > 0 THEN substr(line, 1, strpos(line, '|') - 1) END AS product_key,
                   CASE WHEN strpos(line, '|') > 0 THEN substr(line, strpos(line, '|') + 1) END AS v
            FROM products),
     cj AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM pl),
     co AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM cj),
     pv AS (SELECT line_no, product_key, v = '' AS deleted,
                   CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
                             OR (json_type(obj, '$.id') = 'VARCHAR'
                                 AND regexp_full_match(json_extract_string(obj, '$.id'), '[0-9]+'))
                        THEN TRY_CAST(json_extract_string(obj, '$.id') AS BIGINT) END AS product_id,
                   json_extract_string(obj, '$.name') AS name
            FROM co WHERE product_key IS NOT NULL AND (v = '' OR obj IS NOT NULL)),
     cat AS (SELECT product_key, arg_max_null(product_id, line_no) AS product_id, arg_max_null(name, line_no) AS name,
                    max(line_no) AS line_no
             FROM pv GROUP BY product_key HAVING NOT arg_max_null(deleted, line_no)),
     s AS (SELECT DISTINCT ON (seq) * FROM score_events),
     m AS (SELECT s.seq, arg_max_null(ch.is_tombstone, (ch.record_ts, ch.seq)) AS del,
                  arg_max_null(ch.name, (ch.record_ts, ch.seq)) AS nm
           FROM s JOIN ch ON ch.record_key = CAST(s.player_id AS VARCHAR) AND ch.record_ts <= s.record_ts
           GROUP BY s.seq),
     e AS (SELECT s.seq, s.player_id, s.product_id, s.score, m.nm AS player_name, cat.name AS game_name
           FROM s JOIN m USING (seq) JOIN cat ON CAST(s.product_id AS VARCHAR) = cat.product_key
           WHERE NOT m.del AND s.score IS NOT NULL),
     f AS (SELECT DISTINCT ON (product_id, score) * FROM e ORDER BY product_id, score, seq),
     b AS (SELECT f.seq, count(h.seq) AS higher FROM f LEFT JOIN f h
                  ON h.product_id = f.product_id AND h.seq < f.seq AND h.score > f.score GROUP BY f.seq),
     i AS (SELECT f.*, b.higher FROM f JOIN b USING (seq) WHERE b.higher < 3),
     -- The entry pushed out had exactly two higher ones when the new score came.
     x AS (SELECT i.seq, o.seq AS out_seq, o.player_id AS out_player_id, o.score AS out_score
           FROM i JOIN f o ON o.product_id = i.product_id AND o.seq < i.seq AND o.score < i.score
                  JOIN f h ON h.product_id = i.product_id AND h.seq < i.seq AND h.score > o.score
           GROUP BY ALL HAVING count(*) = 2)
SELECT seq, product_id, game_name, CAST(higher + 1 AS INTEGER) AS rank, player_id, player_name, score,
       out_seq, out_player_id, out_score
FROM i LEFT JOIN x USING (seq)
