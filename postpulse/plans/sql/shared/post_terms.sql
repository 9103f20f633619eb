-- The rows that the enclosing query calls `posts`, once per term that their `text` mentions.
WITH terms AS (
    SELECT term_id, trim(term, ' ') AS term,
           translate(trim(term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS needle
    FROM track_terms WHERE trim(term, ' ') <> ''
), texts AS (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS haystack FROM posts
), candidates AS MATERIALIZED (
    SELECT * FROM texts JOIN terms ON contains(haystack, needle)
)
SELECT * EXCLUDE (needle, haystack) FROM candidates
WHERE len(list_filter(
    range(1, length(haystack) + 1),
    lambda i: substr(haystack, i, length(needle)) = needle AND NOT regexp_matches(
        substr(' ' || haystack, i, 1) || substr(haystack, i + length(needle), 1), '[\p{L}\p{N}_]'
    )
)) > 0
