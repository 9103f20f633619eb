SELECT created, 'Reply' AS type FROM ${stored_tweets} WHERE reply_user_id <> -1
