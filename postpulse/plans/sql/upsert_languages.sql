SELECT * FROM ${stored_languages}
UNION
SELECT date_trunc('millisecond', created), language FROM ${accepted_messages}
