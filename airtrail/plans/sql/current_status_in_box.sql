-- uses: decoded
WITH boxed AS (
  SELECT * FROM stored
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN 45.8 AND 47.8 AND longitude BETWEEN 5.9 AND 10.5
),
first_boxed AS (
  SELECT * FROM boxed
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival, "partition", "offset") = 1
),
firsts AS (
  SELECT icao24, origin_country,
         row_number() OVER (ORDER BY arrival, "partition", "offset") AS aircraft_ref_id
  FROM first_boxed
),
lasts AS (
  SELECT * FROM boxed
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT f.aircraft_ref_id, f.icao24 AS transponder_hex, f.origin_country, l.norm_callsign AS callsign,
       l.latitude AS current_lat, l.longitude AS current_lon, l.altitude AS altitude_meters,
       l.velocity_kmh, l.true_track AS heading_deg, l."timestamp" AS last_contact_ts
FROM firsts f JOIN lasts l USING (icao24)
