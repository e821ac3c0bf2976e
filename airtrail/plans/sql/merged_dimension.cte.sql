-- The dimension after the load: existing rows plus unseen codes numbered by first arrival.
first_stored AS (
  SELECT icao24, arrival, "partition", "offset", origin_country
  FROM stored
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival, "partition", "offset") = 1
),
added AS (
  SELECT (SELECT coalesce(max(aircraft_id), 0) FROM dim_aircrafts)
         + row_number() OVER (ORDER BY arrival, "partition", "offset") AS aircraft_id,
         icao24 AS transponder_hex, origin_country, arrival, icao24
  FROM first_stored f
  WHERE NOT EXISTS (SELECT 1 FROM dim_aircrafts d WHERE d.transponder_hex = f.icao24)
),
merged_dim AS (
  SELECT aircraft_id, transponder_hex, origin_country, created_at FROM dim_aircrafts
  UNION ALL
  SELECT aircraft_id, transponder_hex, origin_country,
         CAST((SELECT max("timestamp") FROM position_messages) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
  FROM added
),
code_id AS (
  SELECT transponder_hex, min(aircraft_id) AS aircraft_id FROM merged_dim
  WHERE transponder_hex IS NOT NULL GROUP BY transponder_hex
),
updates AS (
  SELECT c.aircraft_id AS aircraft_ref_id, s.norm_callsign AS callsign, s.latitude AS current_lat,
         s.longitude AS current_lon, s.altitude AS altitude_meters, s.velocity_kmh,
         s.true_track AS heading_deg, s."timestamp" AS last_contact_ts
  FROM stored s JOIN code_id c ON c.transponder_hex = s.icao24
  QUALIFY row_number() OVER (PARTITION BY s.icao24 ORDER BY s.arrival DESC, s."partition" DESC, s."offset" DESC) = 1
),
merged_live AS (
  SELECT * FROM live_status WHERE aircraft_ref_id NOT IN (SELECT aircraft_ref_id FROM updates)
  UNION ALL
  SELECT * FROM updates
)
