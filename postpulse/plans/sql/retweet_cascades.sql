WITH posts AS ${first_deliveries},
spread AS (
    SELECT retweeted_status.id AS original_id, author_id, posts.user.followers_count AS followers, received_at,
           count(*) OVER (PARTITION BY original_id ORDER BY received_at) AS so_far,
           count(*) OVER (PARTITION BY original_id) AS total
    FROM posts WHERE retweeted_status.id IS NOT NULL
), cascades AS (
    SELECT original_id, count(*) AS retweets, count(DISTINCT author_id) AS authors, min(received_at) AS first_at,
           min(received_at) FILTER (2 * so_far >= total) AS half_at, max(received_at) AS last_at
    FROM spread GROUP BY original_id
), audiences AS (
    SELECT original_id, sum(most) AS followers
    FROM (SELECT original_id, author_id, max(followers) AS most FROM spread WHERE author_id IS NOT NULL GROUP BY ALL)
    GROUP BY original_id
)
SELECT original_id, author_id AS original_author_id, retweets, authors, coalesce(followers, 0)::BIGINT AS audience,
       first_at, half_at, last_at
FROM cascades LEFT JOIN audiences USING (original_id) LEFT JOIN posts ON id = original_id
