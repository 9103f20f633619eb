-- The status archive with its times as UTC without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(posted_at)) AS posted_at, make_timestamp(epoch_us(received_at)) AS received_at
)
FROM statuses
