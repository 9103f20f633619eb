SELECT created, 'Retweet' AS type FROM ${stored_tweets} WHERE is_retweeted
