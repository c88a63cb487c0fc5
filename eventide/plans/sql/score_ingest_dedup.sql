-- Score events exactly once.
SELECT seq, src_partition, src_offset, timezone('UTC', record_ts) AS record_ts,
       player_id, product_id, score
FROM (SELECT DISTINCT ON (seq) * FROM score_events)
