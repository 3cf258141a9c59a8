-- First delivery of each file-arrival event and its number of deliveries.
SELECT event_id, bucket, object_name, size_bytes, generation, finalized_at, received_at AS first_received_at, deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS FIRST, bucket ASC NULLS FIRST,
             object_name ASC NULLS FIRST, size_bytes ASC NULLS FIRST, generation ASC NULLS FIRST,
             finalized_at ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY event_id) AS deliveries
  FROM file_arrivals) WHERE rn = 1
