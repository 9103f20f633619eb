SELECT * FROM ${deliveries}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
