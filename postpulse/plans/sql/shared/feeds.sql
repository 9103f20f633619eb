SELECT 'types_data' AS feed, type AS category, max(created) AS timestamp, count(*) AS count
FROM ${stored_types} WHERE created >= TIMESTAMP '2024-01-04 23:59:00' GROUP BY type
UNION ALL
SELECT 'tweet_count_data', NULL, max(created), count(*)
FROM ${stored_tweets} WHERE created >= TIMESTAMP '2024-01-04 23:59:00'
UNION ALL
SELECT 'platform_data', platform, max(created), count(*) FROM ${stored_platforms} GROUP BY platform
UNION ALL
SELECT 'language_data', language, max(created), count(*) FROM ${stored_languages} GROUP BY language
