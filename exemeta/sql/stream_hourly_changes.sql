-- Hourly uploads and removals by event time, counting first deliveries at most an hour late.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                 ORDER BY received_at, sequencer, event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS r
                 FROM object_events)
  WHERE r = 1 AND received_at <= event_time + INTERVAL 1 HOUR
), kinds AS (
  SELECT date_trunc('hour', event_time) AS window_start,
         CASE WHEN starts_with(event_name, 'ObjectCreated:') THEN 'created'
              WHEN starts_with(event_name, 'ObjectRemoved:') THEN 'removed' END AS kind,
         path, size
  FROM firsts
)
SELECT window_start, kind, count(*) AS events, count(DISTINCT path) AS paths,
       CAST(sum(CASE WHEN kind = 'created' THEN coalesce(size, 0) ELSE 0 END) AS BIGINT) AS bytes
FROM kinds WHERE kind IS NOT NULL GROUP BY window_start, kind
