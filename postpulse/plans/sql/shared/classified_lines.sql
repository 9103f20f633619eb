WITH documents AS (
    SELECT line_id, line, try_cast(line AS JSON) AS doc FROM feed_lines
), kinds AS (
    SELECT line_id, doc,
           try_cast(regexp_extract(doc -> '$.id', '^-?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(doc ->> '$.received_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMP) AS received_at,
           CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
                WHEN id IS NOT NULL AND received_at IS NOT NULL THEN 'status'
                WHEN 'OBJECT' IN (json_type(doc, '$.delete'), json_type(doc, '$.limit')) THEN 'notice'
                ELSE 'bad' END AS kind
    FROM documents
), fields AS (
    SELECT line_id, id,
           try_cast(regexp_extract(doc -> '$.author_id', '^-?\d+$') AS BIGINT) AS author_id,
           doc ->> '$.user.name' AS user_name,
           try_cast(regexp_extract(doc -> '$.retweeted_status.id', '^-?\d+$') AS BIGINT) AS retweeted_id,
           try_cast(regexp_extract(doc -> '$.in_reply_to_user_id', '^-?\d+$') AS BIGINT) AS in_reply_to_user_id,
           try_cast(regexp_extract(doc -> '$.quoted_status_id', '^-?\d+$') AS BIGINT) AS quoted_status_id,
           doc ->> '$.place.country_code' AS country_code,
           doc ->> '$.source' AS source, doc ->> '$.text' AS text, doc ->> '$.lang' AS lang, received_at,
           json_type(doc, '$.retweeted_status') IS NOT DISTINCT FROM 'OBJECT' AS is_retweet
    FROM kinds WHERE kind = 'status'
)
SELECT line_id, kind, fields.* EXCLUDE (line_id) FROM kinds LEFT JOIN fields USING (line_id)
