-- Generic records with int_field above 10, one row per record.
SELECT seq, record_key, name, int_field
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
WHERE int_field > 10
