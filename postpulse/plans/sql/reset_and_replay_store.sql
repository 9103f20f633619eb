SELECT table_name, created::DATE AS day, count(*) AS row_count, max(created) AS latest
FROM (
    SELECT 'tweets' AS table_name, language, created FROM ${last_messages}
    UNION ALL
    SELECT DISTINCT 'languages', language, date_trunc('millisecond', created) FROM ${accepted_messages}
)
GROUP BY table_name, day
