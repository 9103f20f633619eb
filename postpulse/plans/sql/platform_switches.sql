WITH posts AS ${first_deliveries},
steps AS (
    SELECT author_id, lag(platform) OVER (PARTITION BY author_id ORDER BY received_at, id) AS from_platform,
           platform AS to_platform
    FROM ${post_platforms} WHERE author_id IS NOT NULL AND platform <> ''
)
SELECT from_platform, to_platform, count(*) AS switches, count(DISTINCT author_id) AS authors
FROM steps WHERE from_platform <> to_platform GROUP BY ALL
