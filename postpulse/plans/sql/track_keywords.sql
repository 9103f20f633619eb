SELECT id, received_at, text FROM ${deliveries}
WHERE regexp_matches(text, '(^|[^\p{L}\p{N}_])(?i:iphone)($|[^\p{L}\p{N}_])')
