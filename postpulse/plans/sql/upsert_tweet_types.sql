WITH posts AS ${accepted_messages}
SELECT * FROM ${stored_types}
UNION
SELECT date_trunc('millisecond', created), type FROM ${post_types}
