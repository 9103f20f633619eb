WITH counts AS (
    SELECT date_trunc('minute', created) AS window_start, type, count(*) AS count,
           list_position(['Regular tweet', 'Retweet', 'Reply', 'Quote'], type) AS place
    FROM ${stored_types} GROUP BY ALL
)
SELECT window_start, type, count, (sum(count) OVER (PARTITION BY window_start ORDER BY place))::BIGINT AS stacked
FROM counts WHERE place > 0
