-- What the dated tweets that the enclosing query calls `posts` add to the three series.
SELECT table_name, dimension, category, date_trunc('millisecond', created) AS created
FROM (
    SELECT 'tweet_types' AS table_name, 'type' AS dimension, type AS category, created FROM ${post_types}
    UNION ALL SELECT 'platform_types', 'platform', platform, created FROM ${post_platforms}
    UNION ALL SELECT 'languages', 'language', language, created FROM posts
)
WHERE created IS NOT NULL
