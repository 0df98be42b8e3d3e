-- Objects and bytes of each class at every day's end, from the latest change to each path by then.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                 ORDER BY received_at, sequencer, event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS r
                 FROM object_events)
  WHERE r = 1
), days AS (
  SELECT unnest(generate_series(min(event_time::DATE), max(event_time::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM object_events
), ranked AS (
  SELECT day, path, event_name, size, row_number() OVER (
    PARTITION BY day, path ORDER BY lpad(upper(sequencer), 64, '0') DESC, event_time DESC, event_id DESC) AS q
  FROM days JOIN firsts ON event_time::DATE <= day
  WHERE starts_with(path, '0/') OR starts_with(path, '1/')
), held AS (
  SELECT day, path, left(path, 1)::INT AS label, coalesce(size, 0) AS size
  FROM ranked WHERE q = 1 AND starts_with(event_name, 'ObjectCreated:')
), changes AS (
  SELECT coalesce(h.day, p.day + 1) AS day, coalesce(h.label, p.label) AS label, h.size,
         h.path IS NOT NULL AS now, p.path IS NOT NULL AS before
  FROM held h FULL JOIN held p ON p.path = h.path AND p.day + 1 = h.day
)
SELECT d.day, l.label, count(*) FILTER (WHERE now) AS objects,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE now AND NOT before) AS added,
       count(*) FILTER (WHERE before AND NOT now) AS removed
FROM days d CROSS JOIN (VALUES (0), (1)) l(label)
LEFT JOIN changes c ON c.day = d.day AND c.label = l.label
GROUP BY ALL
