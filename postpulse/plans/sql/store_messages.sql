WITH posts AS ${accepted_messages}
SELECT 'tweets' AS table_name, NULL::VARCHAR AS category, * FROM ${last_messages}
UNION ALL BY NAME
SELECT DISTINCT table_name, category, created FROM ${post_categories}
