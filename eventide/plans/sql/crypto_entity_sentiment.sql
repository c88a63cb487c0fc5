-- One sentiment row per watched-currency mention in original posts.
WITH r AS (SELECT DISTINCT ON (seq) * FROM tweets),
     v AS (SELECT seq, value, CASE WHEN json_valid(value) THEN value END AS jv FROM r),
     d AS (SELECT seq, value, CASE WHEN reason IS NULL THEN jv END AS jv, reason
           FROM (SELECT seq, value, jv,
                        CASE WHEN value IS NULL OR json_type(jv) = 'NULL' THEN 'null_value'
                             WHEN jv IS NULL OR json_type(jv) <> 'OBJECT' THEN 'malformed' END AS reason
                 FROM v)),
     dec AS (SELECT seq, value, reason, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
                    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract(jv, '$.Id') AS BIGINT) END AS id,
                    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract(jv, '$.CreatedAt') AS BIGINT) END AS created_at,
                    CASE WHEN reason IS NULL THEN json_extract_string(jv, '$.Lang') END AS lang,
                    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract(jv, '$.Retweet') AS BOOLEAN) END AS retweet,
                    CASE WHEN reason IS NULL THEN json_extract_string(jv, '$.Text') END AS text
             FROM d),
     posts AS (SELECT id, created_at,
                     CASE WHEN lang = 'en' THEN text ELSE 'Translated: ' || text END AS t
              FROM dec WHERE status = 'ok' AND NOT coalesce(retweet, false) AND lang IS NOT NULL),
     tok AS (SELECT id, created_at, t, string_split(replace(lower(t), '#', ''), ' ') AS toks FROM posts),
     ex AS (SELECT id, created_at, t, toks, unnest(generate_series(1, len(toks))) AS i FROM tok),
     sent AS (SELECT id, created_at, toks[i] AS entity, t AS text, CAST(i - 1 AS INTEGER) AS token_index
              FROM ex WHERE toks[i] IN ('bitcoin', 'ethereum'))
SELECT id, created_at, entity, text, token_index,
       CAST(('0x' || substr(md5(concat_ws(':', id, token_index, 'sentiment_score')), 1, 13)) AS BIGINT) / pow(16, 13) AS sentiment_score,
       CAST(('0x' || substr(md5(concat_ws(':', id, token_index, 'sentiment_magnitude')), 1, 13)) AS BIGINT) / pow(16, 13) AS sentiment_magnitude,
       CAST(('0x' || substr(md5(concat_ws(':', id, token_index, 'salience')), 1, 13)) AS BIGINT) / pow(16, 13) AS salience
FROM sent
