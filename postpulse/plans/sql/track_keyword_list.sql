WITH posts AS (SELECT id, text FROM ${first_deliveries})
SELECT id, term_id, term FROM ${post_terms}
UNION ALL
SELECT id, NULL, NULL FROM posts WHERE NOT EXISTS (SELECT 1 FROM track_terms WHERE trim(term, ' ') <> '')
