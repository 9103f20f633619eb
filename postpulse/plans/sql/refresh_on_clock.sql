WITH clock AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(appended_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE,
        max(appended_at) + INTERVAL 2 MINUTE, INTERVAL 1 MINUTE)) AS as_of
    FROM ${messages}
), versions AS (
    SELECT *, lead(appended_at) OVER in_log AS superseded_at
    FROM ${accepted_messages}
    WINDOW in_log AS (PARTITION BY tweet_id ORDER BY appended_at, partition_id, msg_offset)
), seen AS (SELECT * FROM clock JOIN versions ON as_of BETWEEN appended_at AND created + INTERVAL 60 SECOND),
posts AS (SELECT * REPLACE ({'as_of': as_of, 'instant': date_trunc('millisecond', created)} AS created) FROM seen)
SELECT as_of, 'tweet_count_data' AS feed, NULL::VARCHAR AS category, max(created) AS timestamp, count(created) AS count
FROM clock LEFT JOIN (FROM seen WHERE superseded_at IS NULL OR superseded_at > as_of) USING (as_of)
GROUP BY as_of
UNION ALL
SELECT created.as_of, 'types_data', type, max(created.instant), count(DISTINCT created.instant)
FROM ${post_types}
GROUP BY ALL
