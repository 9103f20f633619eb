SELECT tweet_id, count(*) AS deliveries, count(DISTINCT msg_value) AS payloads,
       count(DISTINCT date_trunc('millisecond', created)) AS instants, count(DISTINCT partition_id) AS partitions,
       min(created) AS first_created, max(created) AS last_created
FROM ${accepted_messages} GROUP BY tweet_id HAVING count(*) >= 2
