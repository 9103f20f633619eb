WITH posts AS ${accepted_messages},
series AS (SELECT DISTINCT dimension, category, created FROM ${post_categories}),
tweet_counts AS (
    SELECT date_trunc('minute', created) AS window_start, count(*) AS count FROM ${last_messages} GROUP BY ALL
), minutes AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM tweet_counts
), type_counts AS (
    SELECT date_trunc('minute', created) AS window_start, category, count(*) AS count,
           list_position(['Regular tweet', 'Retweet', 'Reply', 'Quote'], category) AS place
    FROM series WHERE dimension = 'type' GROUP BY ALL
), slices AS (
    SELECT dimension, category, count(*) AS count, sum(count(*)) OVER (PARTITION BY dimension) AS total
    FROM series WHERE dimension <> 'type' GROUP BY dimension, category
)
SELECT 'tweet_count' AS chart, window_start, NULL::VARCHAR AS category, coalesce(count, 0) AS count,
       NULL::BIGINT AS stacked, NULL::DOUBLE AS percentage
FROM minutes LEFT JOIN tweet_counts USING (window_start)
UNION ALL
SELECT 'types', window_start, category, count,
       (sum(count) OVER (PARTITION BY window_start ORDER BY place))::BIGINT, NULL
FROM type_counts
UNION ALL
SELECT dimension || 's', NULL, category, count, NULL, ((2000 * count + total) // (2 * total))::DOUBLE / 10 FROM slices
