SELECT *, created::DATE AS day FROM ${flat_deliveries}
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY created DESC) = 1
