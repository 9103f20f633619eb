-- The labels of the tweets that the enclosing query calls `posts`.
SELECT created, 'Retweet' AS type FROM posts WHERE is_retweeted
UNION ALL SELECT created, 'Reply' FROM posts WHERE reply_user_id <> -1
UNION ALL SELECT created, 'Quote' FROM posts WHERE quoted_status_id <> -1
UNION ALL SELECT created, 'Regular tweet' FROM posts WHERE NOT is_retweeted OR reply_user_id = -1 OR quoted_status_id = -1
