-- The five smallest distinct listed paths of each class, with their rank.
WITH listed AS (
  SELECT DISTINCT path, CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label
  FROM object_listing
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
), ranked AS (
  SELECT path, label, CAST(row_number() OVER (PARTITION BY label ORDER BY path) AS INTEGER) AS rank
  FROM listed
)
SELECT path, label, rank FROM ranked WHERE rank <= 5
