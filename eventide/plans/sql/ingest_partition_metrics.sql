-- Delivery metrics per log partition of the score topic.
SELECT src_partition, count(*) AS rows, count(DISTINCT seq) AS records,
       count(*) - count(DISTINCT seq) AS copies,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       max(src_offset) - min(src_offset) + 1 - count(DISTINCT src_offset) AS missing_offsets,
       timezone('UTC', min(record_ts)) AS min_record_ts, timezone('UTC', max(record_ts)) AS max_record_ts
FROM score_events GROUP BY src_partition
