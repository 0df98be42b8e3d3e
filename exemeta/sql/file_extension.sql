-- Each distinct listed key with the last extension of its base name, lower-cased.
SELECT DISTINCT path,
       lower(regexp_extract(path, '(?:\A|/)\.*[^/.][^/]*\.([^/.]*)\z', 1)) AS extension
FROM object_listing
