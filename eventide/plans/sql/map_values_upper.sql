-- Generic records with upper-cased name and doubled int_field (64-bit).
SELECT seq, record_key, upper(name) AS name, CAST(int_field AS BIGINT) * 2 AS int_field_doubled
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
