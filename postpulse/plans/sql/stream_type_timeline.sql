WITH labels AS ${stored_types}
SELECT date_trunc('minute', created) AS window_start, type, count(*) AS count, max(created) AS timestamp FROM labels
WHERE window_start + INTERVAL 70 SECOND <= (SELECT max(created) FROM labels)
GROUP BY ALL
