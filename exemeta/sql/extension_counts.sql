-- Distinct listed class paths per label and extension.
WITH listed AS (
  SELECT DISTINCT path, CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label
  FROM object_listing
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
)
SELECT label,
       lower(regexp_extract(path, '(?:\A|/)\.*[^/.][^/]*\.([^/.]*)\z', 1)) AS extension,
       count(*) AS paths
FROM listed GROUP BY ALL
