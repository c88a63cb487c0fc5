-- Re-keyed generic records with the enriched value.
SELECT seq,
       coalesce(record_key, 'null') || '_enriched' AS new_key,
       'enriched-data' AS name,
       CAST(int_field AS DOUBLE) + double_field AS some_enriched_data
FROM (SELECT DISTINCT ON (seq) * FROM model_records)
