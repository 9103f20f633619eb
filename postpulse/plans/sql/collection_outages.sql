WITH outages AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until
    FROM ${deliveries}
    QUALIFY silent_until > silent_from + INTERVAL 5 MINUTE
)
SELECT silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds,
       count(id) AS recovered
FROM outages LEFT JOIN ${first_deliveries}
    ON posted_at > silent_from AND posted_at < silent_until AND received_at >= silent_until
GROUP BY ALL
