SELECT created, 'Quote' AS type FROM ${stored_tweets} WHERE quoted_status_id <> -1
