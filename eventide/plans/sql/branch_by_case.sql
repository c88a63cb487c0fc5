-- Branch by the first letter of the name; the first matching branch wins.
SELECT seq,
       CASE WHEN regexp_full_match(name, '[A-Z][^\n\r\x{85}\x{2028}\x{2029}]*') THEN 'uppercase'
            WHEN regexp_full_match(name, '[a-z][^\n\r\x{85}\x{2028}\x{2029}]*') THEN 'lowercase'
            ELSE 'default' END AS branch,
       name
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
