-- Final live count (0 or 1) per player key that ever had a version.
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
     ch AS (SELECT * FROM pd WHERE is_tombstone OR NOT decode_error)
SELECT record_key, CASE WHEN arg_max_null(is_tombstone, seq) THEN 0 ELSE 1 END::BIGINT AS player_count
FROM ch GROUP BY record_key HAVING count(*) FILTER (WHERE NOT is_tombstone) > 0
