WITH sorted AS (
    SELECT file_name, kind, received_at, CASE WHEN kind = 'notice' THEN try_cast(line AS JSON) END AS notice
    FROM feed_lines JOIN ${classified_lines} USING (line_id)
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (kind = 'status') AS statuses, count(*) FILTER (kind = 'bad') AS bad_lines,
       count(*) FILTER (json_type(notice, '$.delete') = 'OBJECT') AS delete_notices,
       count(*) FILTER (json_type(notice, '$.limit') = 'OBJECT') AS limit_notices,
       max(try_cast(regexp_extract(notice -> '$.limit.track', '^-?\d+$') AS BIGINT)) AS most_withheld,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM sorted GROUP BY file_name
