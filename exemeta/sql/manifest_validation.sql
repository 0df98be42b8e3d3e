-- Each manifest line with the first reason it would not yield a file, or ok.
WITH lines AS (
  SELECT manifest_id, line_no,
         nullif(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '') AS path
  FROM path_manifests
), firsts AS (
  SELECT manifest_id, path, min(line_no) AS first_line
  FROM lines WHERE path IS NOT NULL GROUP BY manifest_id, path
)
SELECT l.manifest_id, l.line_no, l.path,
       CASE WHEN l.path IS NULL THEN 'blank'
            WHEN l.line_no > f.first_line THEN 'repeat'
            WHEN NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.path = l.path) THEN 'not_stored'
            WHEN NOT (starts_with(l.path, '0/') OR starts_with(l.path, '1/')) THEN 'no_class'
            ELSE 'ok' END AS issue
FROM lines l LEFT JOIN firsts f ON f.manifest_id = l.manifest_id AND f.path = l.path
