WITH posts AS ${stored_tweets}
SELECT quoting.tweet_id, quoting.quoted_status_id, quoting.created, original.user AS quoted_user,
       original.created AS quoted_created
FROM posts quoting JOIN posts original ON original.tweet_id = quoting.quoted_status_id
WHERE quoting.quoted_status_id NOT IN (-1, quoting.tweet_id)
  AND quoting.created BETWEEN original.created AND original.created + INTERVAL 60 MINUTE
