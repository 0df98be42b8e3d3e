-- Ledger rows whose key's latest change is a removal.
WITH deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer,
    event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS delivery
  FROM object_events
), latest AS (
  SELECT path, event_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY path ORDER BY lpad(upper(sequencer), 64, '0') DESC, event_time DESC, event_id DESC
    ) AS q FROM deliveries WHERE delivery = 1)
  WHERE q = 1
)
SELECT m.id, m.path
FROM file_metadata m JOIN latest l ON l.path = m.path
WHERE starts_with(l.event_name, 'ObjectRemoved:')
