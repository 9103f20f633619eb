-- The rows that the enclosing query calls `posts`, each with its client.
SELECT *, regexp_extract(source, '<a href.*?>(.*)</a>', 1) AS platform FROM posts
