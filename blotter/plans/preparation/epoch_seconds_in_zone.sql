-- An hour earlier on the clock, the offset from before a change applies to skipped and repeated times alike.
-- It is right wherever it leads back to the same clock time, or the time is one that was skipped.
WITH $incident_views,
instants AS (
    SELECT
        incident_id,
        date_time,
        epoch(timezone('America/Denver', date_time)) AS as_written,
        epoch(timezone('America/Denver', date_time - INTERVAL 1 HOUR)) + 3600 AS by_earlier_offset
    FROM timed
)
SELECT
    incident_id,
    date_time,
    CASE WHEN timezone('America/Denver', to_timestamp(by_earlier_offset)) = date_time
              OR timezone('America/Denver', to_timestamp(as_written)) <> date_time
         THEN by_earlier_offset
         ELSE as_written
    END AS epoch_seconds
FROM instants
