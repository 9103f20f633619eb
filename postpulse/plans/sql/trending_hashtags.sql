WITH hourly AS (
    SELECT date_trunc('hour', received_at) AS hour_start, hashtag, count(*) AS uses FROM ${hashtag_uses} GROUP BY ALL
), compared AS (
    SELECT hourly.*, coalesce(earlier.uses, 0) AS previous_uses
    FROM hourly LEFT JOIN hourly earlier
        ON earlier.hashtag = hourly.hashtag AND earlier.hour_start = hourly.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY uses - previous_uses DESC, hashtag))::INTEGER AS rank,
       hashtag, uses, previous_uses
FROM compared WHERE uses > previous_uses QUALIFY rank <= 10
