-- uses: decoded, merged_dimension
WITH mx AS (SELECT icao24, max("timestamp") AS max_ts FROM stored GROUP BY icao24)
SELECT u.aircraft_ref_id, u.last_contact_ts, m.max_ts, m.max_ts - u.last_contact_ts AS lag_s
FROM updates u JOIN code_id c ON c.aircraft_id = u.aircraft_ref_id
JOIN mx m ON m.icao24 = c.transponder_hex
WHERE m.max_ts IS NOT NULL AND (u.last_contact_ts IS NULL OR u.last_contact_ts < m.max_ts)
