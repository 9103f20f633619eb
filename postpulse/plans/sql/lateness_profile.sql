WITH behind AS (
    SELECT partition_id,
           epoch_us(max(created) OVER (PARTITION BY partition_id ORDER BY msg_offset)) - epoch_us(created) AS lateness
    FROM ${accepted_messages}
)
SELECT partition_id, allowed_seconds, count(*) AS messages,
       count(*) FILTER (lateness > allowed_seconds * 1000000::BIGINT) AS late, late / messages AS late_share
FROM (SELECT *, unnest([0, 10, 60, 600, 3600]) AS allowed_seconds FROM behind)
GROUP BY partition_id, allowed_seconds
