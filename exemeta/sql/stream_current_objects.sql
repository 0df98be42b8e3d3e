-- Keys whose latest change (sequencer as a hex number, then event time, then id) is a create.
WITH deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer,
    event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS delivery
  FROM object_events
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY path ORDER BY lpad(upper(sequencer), 64, '0') DESC, event_time DESC, event_id DESC
  ) AS r
  FROM deliveries WHERE delivery = 1
)
SELECT path, size, etag, event_time AS modified
FROM ranked WHERE r = 1 AND starts_with(event_name, 'ObjectCreated:')
