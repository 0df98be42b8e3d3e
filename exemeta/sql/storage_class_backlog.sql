-- Unprocessed listed class files per label and storage class of their latest listing row.
WITH latest AS (
  SELECT path, storage_class, size FROM (
    SELECT *, row_number() OVER (
      PARTITION BY path ORDER BY modified DESC, storage_class DESC, size DESC) AS r
    FROM object_listing
    WHERE starts_with(path, '0/') OR starts_with(path, '1/'))
  WHERE r = 1
)
SELECT CASE WHEN starts_with(l.path, '0/') THEN 0 ELSE 1 END AS label,
       l.storage_class,
       count(*) AS files,
       CAST(sum(l.size) AS BIGINT) AS listed_bytes
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = l.path)
GROUP BY ALL
