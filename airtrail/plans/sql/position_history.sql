-- uses: decoded, merged_dimension
SELECT s."partition", s."offset", c.aircraft_id AS aircraft_ref_id, s.norm_callsign AS callsign, s.latitude,
       s.longitude, s.altitude, s.velocity_kmh, s.true_track, s."timestamp",
       CAST(to_timestamp(s."timestamp") AT TIME ZONE 'UTC' AS DATE) AS day
FROM stored s JOIN code_id c ON c.transponder_hex = s.icao24
