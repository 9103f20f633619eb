SELECT partition_id, lag(msg_offset) OVER log_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing, lag(appended_at) OVER log_order AS before_at, appended_at AS after_at
FROM ${messages}
WINDOW log_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
