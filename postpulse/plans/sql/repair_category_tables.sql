WITH posts AS ${stored_tweets}, mended AS (
    SELECT table_name, category, created FROM ${post_categories}
    UNION SELECT 'tweet_types', type, created FROM ${stored_types}
    UNION SELECT 'platform_types', platform, created FROM ${stored_platforms}
    UNION SELECT 'languages', language, created FROM ${stored_languages}
)
SELECT table_name, created::DATE AS day, count(*) AS row_count, max(created) AS latest FROM mended GROUP BY ALL
