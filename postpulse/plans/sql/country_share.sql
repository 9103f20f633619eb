WITH counts AS (
    SELECT country_code, language, count(*) AS n FROM tweets GROUP BY ALL
), countries AS (
    SELECT country_code, sum(n)::BIGINT AS count, country_code NOT IN ('none', '') AS located,
           first(language ORDER BY n DESC, language) FILTER (language IS NOT NULL) AS top_language
    FROM counts GROUP BY country_code
)
SELECT country_code, count, ((2000 * count + total) // (2 * total))::DOUBLE / 10 AS percentage,
       CASE WHEN located THEN ((2000 * count + placed) // (2 * placed))::DOUBLE / 10 END AS located_percentage,
       top_language
FROM (SELECT *, sum(count) OVER () AS total, sum(count) FILTER (located) OVER () AS placed FROM countries)
