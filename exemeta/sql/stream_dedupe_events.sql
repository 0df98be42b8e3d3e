-- One row per event id: its first delivery (smallest received_at, then smallest sequencer).
SELECT event_id, event_time, received_at, event_name, path, size, etag, sequencer
FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                 ORDER BY received_at, sequencer, event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS r
      FROM object_events)
WHERE r = 1
