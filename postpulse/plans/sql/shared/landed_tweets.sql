SELECT id AS tweet_id, user_name AS "user", is_retweet AS is_retweeted,
       coalesce(in_reply_to_user_id, -1) AS reply_user_id, coalesce(quoted_status_id, -1) AS quoted_status_id,
       coalesce(country_code, 'none') AS country_code, source, text AS tweet_text, lang AS language,
       received_at AS created
FROM ${classified_lines} WHERE kind = 'status'
