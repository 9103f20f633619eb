WITH counts AS (
    SELECT type, date_trunc('minute', created) AS window_start, count(*) AS count FROM ${stored_types} GROUP BY ALL
), baselines AS (
    SELECT *, coalesce(sum(count) OVER hour_before, 0) AS total,
           60 * coalesce(sum(count * count) OVER hour_before, 0) - total * total AS spread
    FROM counts
    WINDOW hour_before AS (
        PARTITION BY type ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT type, window_start, count, total::DOUBLE / 60 AS baseline_mean, sqrt(spread) / 60 AS baseline_stddev
FROM baselines
WHERE window_start >= (SELECT min(window_start) FROM counts) + INTERVAL 60 MINUTE
  AND count >= 5 AND 60 * count > total AND (60 * count - total) * (60 * count - total) > 9 * spread
