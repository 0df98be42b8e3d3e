-- Recorded metadata per label, file type and architecture, each path once (smallest id).
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY id) AS r FROM file_metadata)
  WHERE r = 1 AND (starts_with(path, '0/') OR starts_with(path, '1/'))
)
SELECT CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label,
       file_type, architecture,
       count(*) AS files,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size,
       avg(num_imports) AS avg_imports,
       avg(num_exports) AS avg_exports
FROM firsts GROUP BY ALL
