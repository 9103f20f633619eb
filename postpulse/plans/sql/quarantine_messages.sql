SELECT partition_id, msg_offset, appended_at,
       CASE WHEN coalesce(trim(msg_value, ' '), '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN tweet_id IS NULL THEN 'bad_id'
            ELSE 'bad_created' END AS reason,
       msg_value
FROM ${decoded_messages} WHERE tweet_id IS NULL OR created IS NULL
