WITH notices AS (
    SELECT try_cast(regexp_extract(try_cast(line AS JSON) -> '$.delete.status.id', '^-?\d+$') AS BIGINT) AS tweet_id
    FROM feed_lines
)
SELECT * FROM ${stored_tweets} ANTI JOIN notices USING (tweet_id)
