-- Running per-name state after every record.
WITH r AS (SELECT DISTINCT ON (seq) seq, coalesce(name, 'UNKNOWN') AS group_key, name, double_field
           FROM model_records),
     w AS (SELECT seq, group_key, double_field,
                  first_value(name) OVER (PARTITION BY group_key ORDER BY seq) AS first_name,
                  count(*) OVER (PARTITION BY group_key ORDER BY seq) AS n,
                  sum(coalesce(double_field, 0.0)) OVER (PARTITION BY group_key ORDER BY seq) AS s
           FROM r)
SELECT seq, group_key, first_name AS name,
       CASE WHEN n = 1 THEN double_field ELSE s END AS double_sum
FROM w
