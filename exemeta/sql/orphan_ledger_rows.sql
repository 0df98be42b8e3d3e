-- Ledger rows whose key no longer exists in the store.
SELECT m.id, m.path,
       CASE WHEN starts_with(m.path, '0/') THEN 0 WHEN starts_with(m.path, '1/') THEN 1 END AS label
FROM file_metadata m
WHERE NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.path = m.path)
