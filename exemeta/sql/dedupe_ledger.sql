-- The ledger with one row per path: the row with the smallest id, unchanged.
SELECT id, path, size, file_type, architecture, num_imports, num_exports
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY id) AS r FROM file_metadata)
WHERE r = 1
