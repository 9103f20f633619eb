-- The wire messages of the tweets that the enclosing query calls `posts`.
SELECT tweet_id::VARCHAR AS key,
       json_object(
           'tweetId', tweet_id, 'user', posts.user, 'isRetweet', is_retweeted, 'replyUserId', reply_user_id,
           'quotedStatusId', quoted_status_id, 'countryCode', country_code, 'source', source, 'text', tweet_text,
           'language', language, 'created', strftime(created, '%Y-%m-%dT%H:%M:%S.%f')
       )::VARCHAR AS value
FROM posts
