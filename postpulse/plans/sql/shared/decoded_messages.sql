SELECT partition_id, msg_offset, appended_at, msg_value, doc IS NOT NULL AS is_object,
       try_cast(regexp_extract(doc -> 'tweetId', '^-?\d+$') AS BIGINT) AS tweet_id,
       doc ->> 'user' AS "user",
       CASE WHEN json_type(doc, 'isRetweet') = 'BOOLEAN' THEN (doc ->> 'isRetweet') = 'true' END AS is_retweeted,
       try_cast(regexp_extract(doc -> 'replyUserId', '^-?\d+$') AS BIGINT) AS reply_user_id,
       try_cast(regexp_extract(doc -> 'quotedStatusId', '^-?\d+$') AS BIGINT) AS quoted_status_id,
       doc ->> 'countryCode' AS country_code,
       doc ->> 'source' AS source,
       doc ->> 'text' AS tweet_text,
       doc ->> 'language' AS language,
       try_cast(regexp_extract(doc ->> 'created', '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMP) AS created
FROM ${messages}
