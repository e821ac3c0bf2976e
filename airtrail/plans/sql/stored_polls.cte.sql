-- Published reports of the polls that the warehouse stores, in order of poll and position.
stored AS (
  SELECT icao24, origin_country, poll_id AS arrival, 0 AS "partition", pos AS "offset", nullif(callsign, '') AS norm_callsign,
    latitude, longitude, altitude, velocity * 3.6 AS velocity_kmh, true_track, "timestamp"
  FROM pub
  WHERE icao24 IS NOT NULL AND length(icao24) <= 24 AND coalesce(length(rtrim(origin_country, ' ')), 0) <= 100
    AND coalesce(length(callsign), 0) <= 20
)
