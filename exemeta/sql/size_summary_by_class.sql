-- Exact size statistics of the stored objects of each class; median is the ceil(n/2)-th smallest.
WITH sized AS (
  SELECT CASE WHEN starts_with(path, '0/') THEN 0 ELSE 1 END AS label,
         CAST(octet_length(content) AS BIGINT) AS size
  FROM store_objects
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
)
SELECT label,
       count(*) AS objects,
       CAST(sum(size) AS BIGINT) AS total_bytes,
       min(size) AS min_size,
       max(size) AS max_size,
       list_sort(list(size))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_size,
       sum(size) / count(*) AS mean_size
FROM sized GROUP BY label
