-- Parts of 8 MiB of content in key order, with the range of paths each one covers.
WITH placed AS (
    SELECT path, octet_length(content) AS size,
           coalesce(sum(octet_length(content)) OVER (
               ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM store_objects
)
SELECT CAST(1 + before // 8388608 AS BIGINT) AS part,
       min(path) AS first_path,
       max(path) AS last_path,
       count(*) AS objects,
       CAST(sum(size) AS BIGINT) AS bytes
FROM placed
GROUP BY 1
