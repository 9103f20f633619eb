WITH posts AS ${stored_tweets}
SELECT * FROM ${post_types}
