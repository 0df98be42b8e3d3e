-- Distinct listed class paths that the ledger records.
SELECT DISTINCT l.path, CASE WHEN starts_with(l.path, '0/') THEN 0 ELSE 1 END AS label
FROM object_listing l
WHERE (starts_with(l.path, '0/') OR starts_with(l.path, '1/'))
  AND EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = l.path)
