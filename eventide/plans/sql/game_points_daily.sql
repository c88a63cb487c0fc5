-- Events and points per game name and UTC day, over the merged score topics.
WITH pl AS (SELECT line_no, CASE WHEN strpos(line, '|') > 0 THEN substr(line, 1, strpos(line, '|') - 1) END AS product_key,
                   CASE WHEN strpos(line, '|') > 0 THEN substr(line, strpos(line, '|') + 1) END AS v
            FROM products),
     pj AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM pl),
     po AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM pj),
     pv AS (SELECT line_no, product_key, v = '' AS deleted,
                   CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
                             OR (json_type(obj, '$.id') = 'VARCHAR'
                                 AND regexp_full_match(json_extract_string(obj, '$.id'), '[0-9]+'))
                        THEN TRY_CAST(json_extract_string(obj, '$.id') AS BIGINT) END AS product_id,
                   json_extract_string(obj, '$.name') AS name
            FROM po WHERE product_key IS NOT NULL AND (v = '' OR obj IS NOT NULL)),
     cat AS (SELECT product_key, arg_max_null(product_id, line_no) AS product_id, arg_max_null(name, line_no) AS name,
                    max(line_no) AS line_no
             FROM pv GROUP BY product_key HAVING NOT arg_max_null(deleted, line_no)),
     s AS (SELECT DISTINCT ON (seq) * FROM score_events),
     g AS (SELECT DISTINCT ON (seq) * FROM game_scores),
     u AS (SELECT cat.name AS game, s.record_ts, s.score AS points, 1 AS product
           FROM s JOIN cat ON CAST(s.product_id AS VARCHAR) = cat.product_key
           UNION ALL SELECT record_key, record_ts, score, 0 FROM g)
SELECT game, CAST(timezone('UTC', record_ts) AS DATE) AS day, count(*) AS events,
       sum(product)::BIGINT AS product_events, sum(coalesce(points, 0))::DOUBLE AS points
FROM u WHERE game IS NOT NULL
GROUP BY game, day
