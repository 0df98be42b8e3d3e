-- Paths recorded more than once, with id range and whether the copies' values disagree.
SELECT path,
       count(*) AS copies,
       min(id) AS first_id,
       max(id) AS last_id,
       count(DISTINCT {'size': size, 'file_type': file_type, 'architecture': architecture,
                       'num_imports': num_imports, 'num_exports': num_exports}) > 1 AS conflicting
FROM file_metadata
GROUP BY path
HAVING count(*) > 1
