-- Scores with the player's name as the player table stood at the score's time.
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
     s AS (SELECT DISTINCT ON (seq) * FROM score_events),
     m AS (SELECT s.seq, arg_max_null(ch.is_tombstone, (ch.record_ts, ch.seq)) AS del,
                  arg_max_null(ch.name, (ch.record_ts, ch.seq)) AS nm
           FROM s JOIN ch ON ch.record_key = CAST(s.player_id AS VARCHAR) AND ch.record_ts <= s.record_ts
           GROUP BY s.seq)
SELECT s.seq, timezone('UTC', s.record_ts) AS record_ts, player_id, product_id, score, m.nm AS player_name
FROM s JOIN m USING (seq) WHERE NOT m.del
