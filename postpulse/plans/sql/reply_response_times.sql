WITH posts AS (
    SELECT * FROM ${first_deliveries} WHERE author_id IS NOT NULL AND posted_at IS NOT NULL
), waits AS (
    SELECT asked.in_reply_to_user_id AS account_id, (
        SELECT (epoch_us(min(answer.posted_at)) - epoch_us(asked.posted_at)) / 1e6 FROM posts answer
        WHERE answer.in_reply_to_status_id = asked.id AND answer.author_id = asked.in_reply_to_user_id
          AND answer.posted_at >= asked.posted_at
    ) AS wait
    FROM posts asked WHERE asked.in_reply_to_user_id <> asked.author_id
)
SELECT account_id, count(*) AS addressed, count(wait) AS answered, median(wait) AS median_wait, max(wait) AS longest_wait
FROM waits GROUP BY account_id
