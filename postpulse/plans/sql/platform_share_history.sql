WITH counts AS (
    SELECT date_trunc('hour', created) AS seen_in, platform, count(*) AS n FROM ${stored_platforms} GROUP BY ALL
), to_date AS (
    SELECT hour_start, platform, coalesce(sum(n) FILTER (seen_in = hour_start), 0)::BIGINT AS added,
           sum(n)::BIGINT AS count
    FROM (SELECT DISTINCT seen_in AS hour_start FROM counts) JOIN counts ON seen_in <= hour_start
    GROUP BY hour_start, platform
)
SELECT * EXCLUDE (total), ((2000 * count + total) // (2 * total))::DOUBLE / 10 AS percentage
FROM (SELECT *, sum(count) OVER (PARTITION BY hour_start) AS total FROM to_date)
