WITH posts AS ${accepted_messages}
SELECT 'platform_data' AS feed, platform AS category, max(created) AS timestamp, count(*) AS count
FROM ${post_platforms} GROUP BY platform
UNION ALL
SELECT 'language_data', language, max(created), count(*) FROM posts GROUP BY language
