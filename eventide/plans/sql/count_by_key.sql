-- Records per non-null record key.
SELECT record_key, count(*) AS count
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
WHERE record_key IS NOT NULL
GROUP BY record_key
