-- One row per word of the name under the original record key.
WITH r AS (SELECT DISTINCT ON (seq) seq, record_key,
                  regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped
           FROM model_records),
     w AS (SELECT seq, record_key, string_split_regex(stripped, '[ \t\n\r\f\x0B]+') AS words
           FROM r WHERE stripped IS NOT NULL AND stripped <> ''),
     e AS (SELECT seq, record_key, words, unnest(generate_series(1, len(words))) AS i FROM w)
SELECT seq, CAST(i - 1 AS INTEGER) AS position, record_key, words[i] AS word FROM e
