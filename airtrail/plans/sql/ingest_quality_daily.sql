-- uses: decoded
WITH landed AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows
  FROM position_messages GROUP BY 1
),
q AS (
  SELECT CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_messages,
    count(*) FILTER (WHERE reason = 'unparsable') AS n_unparsable,
    count(*) FILTER (WHERE reason = 'no_position') AS n_no_position,
    count(*) FILTER (WHERE reason = 'no_icao24') AS n_no_icao24,
    count(*) FILTER (WHERE reason = 'too_long') AS n_too_long,
    count(*) FILTER (WHERE accepted AND (latitude = 0 OR longitude = 0)) AS n_zero_position,
    count(*) FILTER (WHERE reason IS NULL) AS n_stored,
    count(*) FILTER (WHERE reason IS NULL AND "timestamp" IS NOT NULL
                     AND epoch_us(arrival) - "timestamp" * 1000000 > 600000000) AS n_late
  FROM faults GROUP BY 1
)
SELECT l.day, l.n_rows, q.n_messages, q.n_unparsable, q.n_no_position, q.n_no_icao24, q.n_too_long,
       q.n_zero_position, q.n_stored, q.n_late
FROM landed l JOIN q USING (day)
