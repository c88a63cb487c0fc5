-- Per name group: first name and sum of double_field (a single record keeps its value).
WITH r AS (SELECT DISTINCT ON (seq) seq, coalesce(name, 'UNKNOWN') AS group_key, name, double_field
           FROM model_records)
SELECT group_key,
       arg_min_null(name, seq) AS name,
       CASE WHEN count(*) = 1 THEN arg_min_null(double_field, seq)
            ELSE sum(coalesce(double_field, 0.0)) END AS double_sum
FROM r GROUP BY group_key
