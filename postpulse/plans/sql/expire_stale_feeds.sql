WITH judged AS (
    SELECT *, "timestamp" + INTERVAL 60 SECOND >= viewed_at AS fresh
    FROM (SELECT *, TIMESTAMP '2024-01-05' + to_minutes(unnest([0, 1, 2])) AS viewed_at FROM ${feeds})
)
SELECT viewed_at, feed, category, "timestamp", CASE WHEN fresh THEN count ELSE 0 END AS count
FROM judged WHERE fresh OR feed = 'types_data'
