-- Distinct listed class paths with fetched, empty or not_found and the byte length.
WITH listed AS (
  SELECT DISTINCT path, CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label
  FROM object_listing
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
)
SELECT l.path, l.label,
       CASE WHEN s.path IS NULL THEN 'not_found'
            WHEN octet_length(s.content) = 0 THEN 'empty'
            ELSE 'fetched' END AS status,
       CAST(octet_length(s.content) AS BIGINT) AS size
FROM listed l LEFT JOIN store_objects s ON s.path = l.path
