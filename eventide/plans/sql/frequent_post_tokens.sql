-- Tokens making up at least one percent of all tokens of original posts (exact counts).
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
     toks AS (SELECT unnest(string_split_regex(replace(lower(text), '#', ''), '[ \t\n\r\f\x0B]+')) AS token
              FROM dec WHERE status = 'ok' AND NOT coalesce(retweet, false)),
     c AS (SELECT token, count(*) AS n FROM toks WHERE token <> '' GROUP BY token)
SELECT token, CAST(n AS DOUBLE) AS est_count FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
