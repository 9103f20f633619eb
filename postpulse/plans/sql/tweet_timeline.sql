WITH counts AS (
    SELECT date_trunc('minute', created) AS window_start, count(*) AS count FROM ${stored_tweets} GROUP BY ALL
), minutes AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start FROM counts
)
SELECT window_start, coalesce(count, 0) AS count FROM minutes LEFT JOIN counts USING (window_start)
