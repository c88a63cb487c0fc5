-- Generic records re-keyed by name, UNKNOWN for a null or empty name.
SELECT seq, CASE WHEN name IS NULL OR name = '' THEN 'UNKNOWN' ELSE name END AS key,
       name, record_key AS old_key
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
