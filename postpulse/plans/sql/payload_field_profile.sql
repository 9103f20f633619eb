WITH fields AS (
    SELECT appended_at, entry.key AS field, entry.type
    FROM ${messages} m, json_each(m.doc) entry
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, entry.key ORDER BY entry.id DESC) = 1
)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       field IN ('tweetId', 'user', 'isRetweet', 'replyUserId', 'quotedStatusId', 'countryCode', 'source', 'text',
                 'language', 'created') AS expected,
       count(*) AS messages, min(appended_at) AS first_at, max(appended_at) AS last_at
FROM fields GROUP BY ALL
