-- Contents held under two or more keys, grouped by the exact bytes.
SELECT min(path) AS first_path,
       count(*) AS copies,
       count(*) FILTER (WHERE starts_with(path, '0/')) AS clean_copies,
       count(*) FILTER (WHERE starts_with(path, '1/')) AS malicious_copies,
       CAST(octet_length(content) AS BIGINT) AS size
FROM store_objects
GROUP BY content
HAVING count(*) >= 2
