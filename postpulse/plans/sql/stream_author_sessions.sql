WITH posts AS (
    SELECT DISTINCT author_id, id, posted_at FROM ${deliveries} WHERE author_id IS NOT NULL AND posted_at IS NOT NULL
), breaks AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at) + INTERVAL 30 MINUTE AS opens
    FROM posts
)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS posts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY posted_at) AS number FROM breaks)
GROUP BY author_id, number
