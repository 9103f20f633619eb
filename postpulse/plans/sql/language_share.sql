SELECT language, count, ((2000 * count + total) // (2 * total))::DOUBLE / 10 AS percentage
FROM (SELECT language, count(*) AS count, sum(count(*)) OVER () AS total FROM languages GROUP BY language)
