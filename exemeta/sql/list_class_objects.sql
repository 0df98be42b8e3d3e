-- Distinct listed keys under the clean (0/) or malicious (1/) prefix, with their label.
SELECT DISTINCT path, CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label
FROM object_listing
WHERE starts_with(path, '0/') OR starts_with(path, '1/')
