-- uses: decoded, merged_dimension
SELECT l.aircraft_ref_id, d.transponder_hex, d.origin_country, l.callsign, l.current_lat,
       l.current_lon, l.altitude_meters, l.velocity_kmh, l.heading_deg, l.last_contact_ts
FROM merged_live l LEFT JOIN merged_dim d ON d.aircraft_id = l.aircraft_ref_id
