-- Recorded paths with the number of ledger rows holding each.
SELECT path, count(*) AS copies FROM file_metadata GROUP BY path
