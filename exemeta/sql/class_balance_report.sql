-- Per label: listed, processed, unprocessed and fetchable-unprocessed distinct class paths.
WITH listed AS (
  SELECT DISTINCT path, CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label
  FROM object_listing
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
), flags AS (
  SELECT l.label,
         EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = l.path) AS processed,
         EXISTS (SELECT 1 FROM store_objects s WHERE s.path = l.path) AS stored
  FROM listed l
), labels AS (SELECT 0 AS label UNION ALL SELECT 1)
SELECT labels.label,
       count(f.label) AS listed,
       count(*) FILTER (WHERE f.processed) AS processed,
       count(*) FILTER (WHERE f.label IS NOT NULL AND NOT f.processed) AS unprocessed,
       count(*) FILTER (WHERE f.label IS NOT NULL AND NOT f.processed AND f.stored) AS fetchable
FROM labels LEFT JOIN flags f ON f.label = labels.label
GROUP BY labels.label
