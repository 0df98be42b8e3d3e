-- First deliveries that arrived more than an hour after the event, with the delay in microseconds.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                 ORDER BY received_at, sequencer, event_time, event_name, path, size NULLS FIRST, etag NULLS FIRST) AS r
                 FROM object_events)
  WHERE r = 1
)
SELECT event_id, path, event_name, event_time, received_at,
       epoch_us(received_at) - epoch_us(event_time) AS delay_us
FROM firsts
WHERE received_at > event_time + INTERVAL 1 HOUR
