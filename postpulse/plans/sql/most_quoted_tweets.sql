WITH ranking AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, quoted_status_id))::INTEGER AS rank, quoted_status_id,
           count(*) AS quotes, count(DISTINCT language) AS language_count
    FROM tweets WHERE quoted_status_id <> -1 GROUP BY quoted_status_id QUALIFY rank <= 100
)
SELECT ranking.*, tweet_id IS NOT NULL AS collected, tweets.user, tweet_text
FROM ranking LEFT JOIN tweets ON tweet_id = ranking.quoted_status_id
