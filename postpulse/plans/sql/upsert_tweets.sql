WITH written AS ${last_messages}
SELECT * FROM written
UNION ALL
SELECT * FROM ${stored_tweets} WHERE tweet_id NOT IN (SELECT tweet_id FROM written)
