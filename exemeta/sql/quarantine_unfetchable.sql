-- Unprocessed distinct listed class keys with no stored object.
SELECT DISTINCT l.path, CASE WHEN starts_with(l.path, '0/') THEN 0 ELSE 1 END AS label,
       'not_found' AS reason
FROM object_listing l
WHERE (starts_with(l.path, '0/') OR starts_with(l.path, '1/'))
  AND NOT EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = l.path)
  AND NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.path = l.path)
