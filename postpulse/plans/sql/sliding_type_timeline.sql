SELECT window_start, type, count(*) AS count, max(created) AS timestamp
FROM (SELECT *, date_trunc('minute', created) - to_minutes(unnest(range(5))) AS window_start FROM ${stored_types})
GROUP BY ALL
