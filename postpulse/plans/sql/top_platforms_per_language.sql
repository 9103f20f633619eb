WITH posts AS ${stored_tweets},
ranked AS (
    SELECT language, platform, count(*) AS n, sum(count(*)) OVER (PARTITION BY language) AS total,
           row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, platform NULLS LAST) AS place
    FROM ${post_platforms} GROUP BY language, platform
)
SELECT language, place::INTEGER AS rank, platform, 1::BIGINT AS platforms, n AS tweet_count, n / total AS share
FROM ranked WHERE place <= 5
UNION ALL
SELECT language, 6, NULL, count(*), sum(n)::BIGINT, sum(n) / total FROM ranked WHERE place > 5 GROUP BY language, total
