SELECT date_trunc('hour', created) AS hour_start, language,
       CASE WHEN created < TIMESTAMP '2024-01-03 12:00:00' THEN 'summary' ELSE 'detail' END AS tier,
       count(*) AS tweet_count
FROM ${stored_tweets} GROUP BY ALL
