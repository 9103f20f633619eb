-- The tweet that each id's last accepted message describes.
SELECT * EXCLUDE (partition_id, msg_offset, appended_at, msg_value, is_object)
FROM ${accepted_messages}
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY appended_at DESC, partition_id DESC, msg_offset DESC) = 1
