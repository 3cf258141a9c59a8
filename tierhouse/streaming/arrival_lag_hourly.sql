-- Files, late files and largest notification lag per hour of object finalisation.
WITH e AS (
  SELECT event_id, finalized_at, received_at AS first_received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS FIRST, bucket ASC NULLS FIRST,
               object_name ASC NULLS FIRST, size_bytes ASC NULLS FIRST, generation ASC NULLS FIRST,
               finalized_at ASC NULLS FIRST) AS rn
    FROM file_arrivals) WHERE rn = 1)
SELECT date_trunc('hour', finalized_at) AS window_start, count(DISTINCT event_id) AS files,
       count(*) FILTER (WHERE epoch_us(first_received_at) - epoch_us(finalized_at) > 3600000000) AS late_files,
       max((epoch_us(first_received_at) - epoch_us(finalized_at)) // 1000000) AS max_lag_seconds
FROM e GROUP BY 1
