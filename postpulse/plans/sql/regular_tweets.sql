WITH posts AS ${stored_tweets}
SELECT * FROM ${post_types} WHERE type = 'Regular tweet'
