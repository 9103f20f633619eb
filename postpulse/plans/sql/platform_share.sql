SELECT platform, count, ((2000 * count + total) // (2 * total))::DOUBLE / 10 AS percentage
FROM (SELECT platform, count(*) AS count, sum(count(*)) OVER () AS total FROM platform_types GROUP BY platform)
