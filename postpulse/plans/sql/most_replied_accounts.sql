WITH posts AS (
    SELECT * FROM ${stored_tweets} WHERE reply_user_id <> -1
), peaks AS (
    SELECT reply_user_id, date_trunc('hour', created) AS peak_hour, count(*) AS peak_replies
    FROM posts WHERE created IS NOT NULL GROUP BY reply_user_id, peak_hour
    QUALIFY row_number() OVER (PARTITION BY reply_user_id ORDER BY peak_replies DESC, peak_hour) = 1
), accounts AS (
    SELECT reply_user_id, count(*) AS replies, count(DISTINCT posts.user) AS names FROM posts GROUP BY reply_user_id
)
SELECT (row_number() OVER (ORDER BY replies DESC, reply_user_id))::INTEGER AS rank, *
FROM accounts LEFT JOIN peaks USING (reply_user_id) QUALIFY rank <= 100
