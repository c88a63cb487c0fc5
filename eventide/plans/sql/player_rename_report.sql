-- How each player's profile changed: versions, names, first and current name.
WITH pr AS (SELECT DISTINCT ON (seq) * FROM players),
     pj AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM pr),
     po AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM pj),
     ch AS (SELECT seq, record_ts, record_key, value IS NULL AS is_tombstone,
                   json_extract_string(obj, '$.name') AS name
            FROM po WHERE value IS NULL OR obj IS NOT NULL)
SELECT record_key,
       count(*) FILTER (WHERE NOT is_tombstone) AS versions,
       count(DISTINCT name) FILTER (WHERE NOT is_tombstone) AS names,
       arg_min_null(name, (record_ts, seq)) FILTER (WHERE NOT is_tombstone) AS first_name,
       CASE WHEN NOT arg_max_null(is_tombstone, (record_ts, seq)) THEN arg_max_null(name, (record_ts, seq)) END AS current_name,
       arg_max_null(is_tombstone, (record_ts, seq)) AS deleted
FROM ch GROUP BY record_key
HAVING count(*) FILTER (WHERE NOT is_tombstone) > 0
