SELECT * FROM ${decoded_messages} WHERE tweet_id IS NOT NULL AND created IS NOT NULL
