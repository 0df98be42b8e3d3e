-- Keys listed but gone, stored but unlisted, or listed with a size other than the bytes'.
WITH listed AS (
  SELECT path, max(size) AS listed_size, min(size) AS listed_min FROM object_listing GROUP BY path
), stored AS (
  SELECT path, CAST(octet_length(content) AS BIGINT) AS stored_size FROM store_objects
), both_sides AS (
  SELECT coalesce(l.path, s.path) AS path, l.listed_size, l.listed_min, s.stored_size
  FROM listed l FULL OUTER JOIN stored s ON l.path = s.path
)
SELECT path,
       CASE WHEN stored_size IS NULL THEN 'listed_only'
            WHEN listed_size IS NULL THEN 'stored_only'
            ELSE 'size_mismatch' END AS issue,
       listed_size, stored_size
FROM both_sides
WHERE stored_size IS NULL OR listed_size IS NULL
   OR listed_size <> stored_size OR listed_min <> stored_size
