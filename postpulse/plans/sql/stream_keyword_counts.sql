WITH posts AS (
    SELECT date_trunc('hour', created) AS hour_start, tweet_text AS text,
           count(*) OVER (PARTITION BY hour_start) AS hour_tweets
    FROM ${stored_tweets} WHERE created IS NOT NULL
)
SELECT hour_start, term_id, count(*) AS mentions, hour_tweets, mentions / hour_tweets AS share
FROM ${post_terms} GROUP BY hour_start, term_id, hour_tweets
