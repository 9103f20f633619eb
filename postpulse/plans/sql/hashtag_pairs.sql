WITH tagged AS (
    SELECT id, hashtag, count(*) OVER (PARTITION BY hashtag) AS uses FROM ${hashtag_uses} WHERE NOT is_retweet
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS together, a.uses AS uses_a, b.uses AS uses_b,
       count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.uses * b.uses) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.uses, b.uses HAVING count(*) >= 3
