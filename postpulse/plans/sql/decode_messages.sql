SELECT * EXCLUDE (appended_at, msg_value, is_object) FROM ${decoded_messages}
