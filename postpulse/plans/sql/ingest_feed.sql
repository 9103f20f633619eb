WITH posts AS (
    SELECT * FROM ${landed_tweets} WHERE regexp_matches(tweet_text, '(^|[^\p{L}\p{N}_])(?i:iphone)($|[^\p{L}\p{N}_])')
)
SELECT * FROM ${encoded_posts}
