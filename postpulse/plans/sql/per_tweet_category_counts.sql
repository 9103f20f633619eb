WITH posts AS ${stored_tweets}
SELECT dimension, category, count(*) AS tweet_count, count(DISTINCT created) AS instants, tweet_count - instants AS lost
FROM ${post_categories} GROUP BY dimension, category
