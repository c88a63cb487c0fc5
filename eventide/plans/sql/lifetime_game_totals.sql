-- Totals per game from the default start on.
SELECT record_key AS game_key, count(*) AS events, sum(coalesce(score, 0))::BIGINT AS total_score
FROM (SELECT DISTINCT ON (seq) * FROM game_scores)
WHERE record_key IS NOT NULL AND record_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
GROUP BY record_key
