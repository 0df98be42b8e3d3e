-- One row per manifest and distinct trimmed non-blank path, with its first line and line count.
WITH lines AS (
  SELECT manifest_id, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS path
  FROM path_manifests
)
SELECT manifest_id, path, min(line_no) AS first_line, count(*) AS lines
FROM lines WHERE path <> '' GROUP BY manifest_id, path
