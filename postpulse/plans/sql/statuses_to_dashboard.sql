WITH posts AS (
    SELECT * FROM ${flat_deliveries}
    WHERE regexp_matches(tweet_text, '(^|[^\p{L}\p{N}_])(?i:iphone)($|[^\p{L}\p{N}_])')
)
SELECT CASE dimension WHEN 'type' THEN 'types_data' ELSE dimension || '_data' END AS feed, category,
       max(created) AS timestamp, count(DISTINCT created) AS count
FROM ${post_categories}
WHERE dimension <> 'type' OR created >= TIMESTAMP '2024-01-04 23:59:00'
GROUP BY ALL
UNION ALL
SELECT 'tweet_count_data', NULL, max(created), count(DISTINCT tweet_id)
FROM posts WHERE created >= TIMESTAMP '2024-01-04 23:59:00'
