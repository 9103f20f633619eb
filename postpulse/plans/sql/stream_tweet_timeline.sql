SELECT date_trunc('minute', received_at) AS window_start, count(*) FILTER (n = 1) AS count,
       count(*) FILTER (n > 1) AS repeats
FROM (SELECT received_at, row_number() OVER (PARTITION BY id ORDER BY received_at) AS n FROM ${deliveries})
GROUP BY ALL
