WITH posts AS ${accepted_messages}
SELECT * FROM ${stored_platforms}
UNION
SELECT date_trunc('millisecond', created), platform FROM ${post_platforms}
