-- The log, with `doc` set where the payload is a JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(appended_at)) AS appended_at),
       CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN try_cast(msg_value AS JSON) END AS doc
FROM topic_messages
