WITH posts AS ${stored_tweets}
SELECT tweet_id, 'Retweet' AS type, created FROM posts WHERE is_retweeted
UNION ALL SELECT tweet_id, 'Reply', created FROM posts WHERE reply_user_id <> -1
UNION ALL SELECT tweet_id, 'Quote', created FROM posts WHERE quoted_status_id <> -1
UNION ALL
SELECT tweet_id, 'Regular tweet', created FROM posts
WHERE NOT is_retweeted AND reply_user_id = -1 AND quoted_status_id = -1
