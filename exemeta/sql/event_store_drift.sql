-- Keys where the state implied by notifications disagrees with the stored bytes.
WITH deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer,
    event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS delivery
  FROM object_events
), latest AS (
  SELECT path, event_name, size FROM (
    SELECT *, row_number() OVER (
      PARTITION BY path ORDER BY lpad(upper(sequencer), 64, '0') DESC, event_time DESC, event_id DESC
    ) AS q FROM deliveries WHERE delivery = 1)
  WHERE q = 1
), state AS (
  SELECT path, starts_with(event_name, 'ObjectCreated:') AS present,
         CASE WHEN starts_with(event_name, 'ObjectCreated:') THEN size END AS state_size
  FROM latest
), stored AS (
  SELECT path, CAST(octet_length(content) AS BIGINT) AS stored_size FROM store_objects
), both_sides AS (
  SELECT coalesce(st.path, so.path) AS path, st.present, st.state_size, so.stored_size
  FROM state st FULL OUTER JOIN stored so ON st.path = so.path
), issues AS (
  SELECT path,
         CASE WHEN present IS NULL THEN 'no_events'
              WHEN present AND stored_size IS NULL THEN 'missing'
              WHEN NOT present AND stored_size IS NOT NULL THEN 'unexpected'
              WHEN present AND (state_size IS NULL OR state_size <> stored_size) THEN 'size_mismatch'
         END AS issue,
         state_size, stored_size
  FROM both_sides
)
SELECT path, issue, state_size, stored_size FROM issues WHERE issue IS NOT NULL
