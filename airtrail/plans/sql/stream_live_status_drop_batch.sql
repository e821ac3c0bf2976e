-- uses: decoded
WITH bad AS (
  SELECT DISTINCT floor(floor(epoch_us(arrival) / 1000000) / 180) AS b FROM faults WHERE reason = 'too_long'
),
kept AS (
  SELECT * FROM faults
  WHERE reason IS NULL AND floor(floor(epoch_us(arrival) / 1000000) / 180) NOT IN (SELECT b FROM bad)
),
kept_first AS (
  SELECT icao24, arrival, "partition", "offset", origin_country
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival, "partition", "offset") = 1
),
kept_added AS (
  SELECT (SELECT coalesce(max(aircraft_id), 0) FROM dim_aircrafts)
         + row_number() OVER (ORDER BY arrival, "partition", "offset") AS aircraft_id, icao24 AS transponder_hex
  FROM kept_first f
  WHERE NOT EXISTS (SELECT 1 FROM dim_aircrafts d WHERE d.transponder_hex = f.icao24)
),
kept_code AS (
  SELECT transponder_hex, min(aircraft_id) AS aircraft_id
  FROM (SELECT aircraft_id, transponder_hex FROM dim_aircrafts UNION ALL SELECT aircraft_id, transponder_hex FROM kept_added)
  WHERE transponder_hex IS NOT NULL GROUP BY transponder_hex
),
kept_updates AS (
  SELECT c.aircraft_id AS aircraft_ref_id, s.norm_callsign AS callsign, s.latitude AS current_lat,
         s.longitude AS current_lon, s.altitude AS altitude_meters, s.velocity_kmh,
         s.true_track AS heading_deg, s."timestamp" AS last_contact_ts
  FROM kept s JOIN kept_code c ON c.transponder_hex = s.icao24
  QUALIFY row_number() OVER (PARTITION BY s.icao24 ORDER BY s.arrival DESC, s."partition" DESC, s."offset" DESC) = 1
)
SELECT * FROM live_status WHERE aircraft_ref_id NOT IN (SELECT aircraft_ref_id FROM kept_updates)
UNION ALL
SELECT * FROM kept_updates
