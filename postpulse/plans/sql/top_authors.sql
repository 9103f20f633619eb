WITH daily AS (
    SELECT received_at::DATE AS day, author_id, last(s.user.name ORDER BY received_at, id) AS name, count(*) AS posts,
           count(retweeted_status) AS retweets, count(in_reply_to_user_id) AS replies, count(quoted_status_id) AS quotes
    FROM ${first_deliveries} s WHERE author_id IS NOT NULL GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY posts DESC, author_id))::INTEGER AS rank, * EXCLUDE (day)
FROM daily QUALIFY rank <= 20
