-- The next run's selection for n = 10: five smallest unprocessed listed paths per class.
WITH candidates AS (
  SELECT DISTINCT l.path, CASE WHEN starts_with(l.path, '0/') THEN 0 ELSE 1 END AS label
  FROM object_listing l
  WHERE (starts_with(l.path, '0/') OR starts_with(l.path, '1/'))
    AND NOT EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = l.path)
), ranked AS (
  SELECT path, label, CAST(row_number() OVER (PARTITION BY label ORDER BY path) AS INTEGER) AS rank
  FROM candidates
)
SELECT path, label, rank FROM ranked WHERE rank <= 5
