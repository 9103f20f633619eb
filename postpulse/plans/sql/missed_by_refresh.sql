WITH firsts AS (
    SELECT created, appended_at FROM ${accepted_messages}
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY appended_at, created) = 1
)
SELECT date_trunc('hour', created) AS hour_start, count(*) AS tweets,
       count(*) FILTER (appended_at >= date_trunc('minute', created) + INTERVAL 1 MINUTE) AS missed,
       missed / count(*) AS missed_share, max(epoch_us(appended_at) - epoch_us(created)) / 1e6 AS longest_delay
FROM firsts GROUP BY hour_start
