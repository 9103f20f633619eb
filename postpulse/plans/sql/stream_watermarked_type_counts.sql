WITH posts AS ${accepted_messages},
labels AS ${post_types}
SELECT created, type, count(*) AS count FROM labels
WHERE created <= (SELECT date_trunc('millisecond', max(created)) FROM labels) - INTERVAL 10 SECOND
GROUP BY ALL
