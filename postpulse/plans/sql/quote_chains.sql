WITH RECURSIVE pointers AS (
    SELECT tweet_id, quoted_status_id, created FROM ${stored_tweets} WHERE quoted_status_id <> -1
), chains AS (
    SELECT tweet_id, created, quoted_status_id AS origin_id, 1 AS depth
    FROM pointers WHERE quoted_status_id NOT IN (SELECT tweet_id FROM pointers)
    UNION ALL
    SELECT pointers.tweet_id, pointers.created, origin_id, depth + 1
    FROM chains JOIN pointers ON quoted_status_id = chains.tweet_id
)
SELECT origin_id, origin_id IN (SELECT tweet_id FROM tweets) AS collected, count(*) FILTER (depth = 1) AS direct,
       count(*) AS total, max(depth) AS max_depth, max(created) AS last_created
FROM chains GROUP BY origin_id
