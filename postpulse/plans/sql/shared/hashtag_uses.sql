SELECT DISTINCT id, received_at, is_retweet, lower(written) AS hashtag
FROM (
    SELECT id, received_at, retweeted_status IS NOT NULL AS is_retweet,
           unnest(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1)) AS written
    FROM ${first_deliveries}
)
