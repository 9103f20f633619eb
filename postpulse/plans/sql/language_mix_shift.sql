WITH counts AS (
    SELECT created::DATE AS day, language, count(*) AS n FROM ${stored_languages} GROUP BY ALL
), grid AS (
    SELECT day, unnest((SELECT list(DISTINCT language) FROM counts)) AS language FROM (SELECT DISTINCT day FROM counts)
), shares AS (
    SELECT day, language, coalesce(n, 0) AS count, count / sum(n) OVER (PARTITION BY day) AS share,
           (rank() OVER (PARTITION BY day ORDER BY count DESC))::INTEGER AS rank
    FROM grid LEFT JOIN counts USING (day, language)
)
SELECT today.day, today.language, today.count, today.share, yesterday.share AS previous_share, today.rank
FROM shares today LEFT JOIN shares yesterday ON yesterday.language = today.language AND yesterday.day = today.day - 1
