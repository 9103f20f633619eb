SELECT id AS tweet_id, s.user.name AS "user", retweeted_status IS NOT NULL AS is_retweeted,
       coalesce(in_reply_to_user_id, -1) AS reply_user_id, coalesce(quoted_status_id, -1) AS quoted_status_id,
       coalesce(place.country_code, 'none') AS country_code, source, text AS tweet_text, lang AS language,
       received_at AS created
FROM ${deliveries} s
