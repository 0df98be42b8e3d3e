-- Ledger rows whose non-null size differs from the stored object's current length.
SELECT m.id, m.path, m.size AS recorded_size, CAST(octet_length(s.content) AS BIGINT) AS current_size
FROM file_metadata m JOIN store_objects s ON s.path = m.path
WHERE m.size IS NOT NULL AND m.size <> octet_length(s.content)
