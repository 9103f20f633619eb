WITH posts AS ${stored_tweets},
expected AS (SELECT table_name, category, created FROM ${post_categories}),
held AS (
    SELECT 'tweet_types' AS table_name, type AS category, created FROM ${stored_types}
    UNION ALL SELECT 'platform_types', platform, created FROM ${stored_platforms}
    UNION ALL SELECT 'languages', language, created FROM ${stored_languages}
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM held)
UNION ALL
SELECT *, 'orphan' FROM (FROM held EXCEPT FROM expected)
