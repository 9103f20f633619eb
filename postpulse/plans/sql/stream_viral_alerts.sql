WITH spread AS (
    SELECT DISTINCT retweeted_status.id AS original_id, id, posted_at FROM ${deliveries}
    WHERE retweeted_status.id IS NOT NULL AND posted_at IS NOT NULL
), paces AS (
    SELECT *, count(*) OVER (
        PARTITION BY original_id ORDER BY posted_at RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW
    ) AS n
    FROM spread
)
SELECT original_id, min(posted_at) AS alert_at, arg_min(n, posted_at) AS pace FROM paces WHERE n >= 5 GROUP BY original_id
