-- Every ledger row breaking a rule, with the sorted codes of the rules it breaks.
WITH copies AS (SELECT path, count(*) AS n FROM file_metadata GROUP BY path),
checked AS (
  SELECT m.id, m.path, list_sort(list_filter([
    CASE WHEN c.n > 1 THEN 'repeated_path' END,
    CASE WHEN regexp_full_match(m.path, '[ \t\n\r\f\v]*') THEN 'blank_path' END,
    CASE WHEN m.size IS NULL THEN 'null_size' END,
    CASE WHEN m.size < 0 THEN 'negative_size' END,
    CASE WHEN m.size >= 2147483648 THEN 'size_over_int32' END,
    CASE WHEN m.file_type IS NOT NULL AND m.file_type NOT IN ('dll', 'exe') THEN 'bad_file_type' END,
    CASE WHEN m.architecture IS NOT NULL AND m.architecture NOT IN ('x32', 'x64') THEN 'bad_architecture' END,
    CASE WHEN m.num_imports < 0 OR m.num_exports < 0 THEN 'negative_count' END,
    CASE WHEN (CAST(m.file_type IS NULL AS INTEGER) + CAST(m.architecture IS NULL AS INTEGER)
               + CAST(m.num_imports IS NULL AS INTEGER) + CAST(m.num_exports IS NULL AS INTEGER))
              BETWEEN 1 AND 3 THEN 'partial_nulls' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM file_metadata m JOIN copies c ON c.path = m.path
)
SELECT id, path, violations FROM checked WHERE len(violations) > 0
