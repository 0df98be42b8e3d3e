-- Per key: creates, removals, first and last event time, and whether its latest change is a create.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                 ORDER BY received_at, sequencer, event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS r
                 FROM object_events)
  WHERE r = 1
), latest AS (
  SELECT path, event_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY path ORDER BY lpad(upper(sequencer), 64, '0') DESC, event_time DESC, event_id DESC
    ) AS q FROM firsts)
  WHERE q = 1
)
SELECT f.path,
       count(*) FILTER (WHERE starts_with(f.event_name, 'ObjectCreated:')) AS creates,
       count(*) FILTER (WHERE starts_with(f.event_name, 'ObjectRemoved:')) AS removals,
       min(f.event_time) AS first_event,
       max(f.event_time) AS last_event,
       starts_with(any_value(l.event_name), 'ObjectCreated:') AS "exists"
FROM firsts f JOIN latest l ON l.path = f.path
GROUP BY f.path
