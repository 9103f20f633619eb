WITH RECURSIVE posts AS (
    SELECT id, in_reply_to_status_id AS parent FROM ${first_deliveries}
), threads AS (
    SELECT id, id AS root_id, 0 AS depth FROM posts WHERE parent IS NULL OR parent NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT posts.id, root_id, depth + 1 FROM threads JOIN posts ON parent = threads.id
)
SELECT id, root_id, depth, thread_size
FROM posts LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads) USING (id)
