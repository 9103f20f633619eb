WITH batched AS (
    SELECT *, count(*) OVER (PARTITION BY partition_id, msg_key, epoch_us(appended_at) // 10000000) AS batch
    FROM ${messages}
)
SELECT partition_id, msg_key, count(*) AS messages, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes,
       min(appended_at) AS first_at, max(appended_at) AS last_at, max(batch) AS peak_batch,
       count(*) / sum(count(*)) OVER (PARTITION BY partition_id) AS partition_share,
       count(*) / sum(count(*)) OVER () AS log_share
FROM batched GROUP BY partition_id, msg_key
