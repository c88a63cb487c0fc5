-- One greeting per user record.
SELECT seq, 'Hello ' || coalesce(value, 'null') || '!' AS greeting
FROM (SELECT DISTINCT ON (seq) * FROM user_names)
