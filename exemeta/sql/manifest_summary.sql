-- Per manifest: lines, blank lines, distinct paths, and how many are stored or recorded.
WITH lines AS (
  SELECT manifest_id, nullif(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '') AS path
  FROM path_manifests
), paths AS (
  SELECT DISTINCT manifest_id, path FROM lines WHERE path IS NOT NULL
), per_path AS (
  SELECT manifest_id,
         count(*) AS distinct_paths,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM store_objects s WHERE s.path = p.path)) AS stored,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = p.path)) AS processed
  FROM paths p GROUP BY manifest_id
), per_line AS (
  SELECT manifest_id, count(*) AS lines, count(*) FILTER (WHERE path IS NULL) AS blank
  FROM lines GROUP BY manifest_id
)
SELECT l.manifest_id, l.lines, l.blank,
       coalesce(p.distinct_paths, 0) AS distinct_paths,
       coalesce(p.stored, 0) AS stored,
       coalesce(p.processed, 0) AS processed
FROM per_line l LEFT JOIN per_path p ON p.manifest_id = l.manifest_id
