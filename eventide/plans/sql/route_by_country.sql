-- Destination topic per record: the key when it has a non-whitespace character.
SELECT seq, record_key,
       CASE WHEN regexp_matches(record_key, '[^\s\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
            THEN record_key ELSE 'unknown-country' END AS topic
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
