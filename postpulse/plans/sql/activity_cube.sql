WITH posts AS (SELECT *, created::DATE AS day FROM ${stored_tweets})
SELECT grouping(day, platform, language, country_code)::INTEGER AS rolled_up, day, platform, language, country_code,
       count(*) AS tweet_count, count(*) FILTER (is_retweeted) AS retweets,
       count(*) FILTER (reply_user_id <> -1) AS replies, count(*) FILTER (quoted_status_id <> -1) AS quotes,
       count(DISTINCT p.user) AS names
FROM ${post_platforms} p
GROUP BY CUBE (day, platform, language, country_code) HAVING count(*) > 0
