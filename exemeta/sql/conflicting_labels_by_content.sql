-- Non-empty contents stored under both a clean and a malicious key, grouped by exact bytes.
SELECT min(path) FILTER (WHERE starts_with(path, '0/')) AS first_clean_path,
       min(path) FILTER (WHERE starts_with(path, '1/')) AS first_malicious_path,
       count(*) FILTER (WHERE starts_with(path, '0/')) AS clean_copies,
       count(*) FILTER (WHERE starts_with(path, '1/')) AS malicious_copies,
       CAST(octet_length(content) AS BIGINT) AS size
FROM store_objects
WHERE (starts_with(path, '0/') OR starts_with(path, '1/')) AND octet_length(content) > 0
GROUP BY content
HAVING count(*) FILTER (WHERE starts_with(path, '0/')) > 0
   AND count(*) FILTER (WHERE starts_with(path, '1/')) > 0
