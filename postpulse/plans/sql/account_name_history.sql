WITH sightings AS (
    SELECT author_id, received_at, arg_max("user".name, id) AS name FROM ${deliveries}
    WHERE author_id IS NOT NULL AND "user".name IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY author_id ORDER BY received_at) AS opens FROM sightings
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY author_id ORDER BY received_at))::INT AS version FROM marked
)
SELECT author_id, version, name, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY author_id ORDER BY version) AS valid_to,
       max(received_at) AS last_seen, count(*) AS sightings
FROM numbered GROUP BY author_id, version, name
