SELECT 'live_status' AS table_name, CAST(aircraft_ref_id AS VARCHAR) AS row_key, aircraft_ref_id
FROM live_status l WHERE aircraft_ref_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_aircrafts d WHERE d.aircraft_id = l.aircraft_ref_id)
UNION ALL
SELECT 'flight_sessions', session_uuid, aircraft_ref_id
FROM flight_sessions s WHERE aircraft_ref_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_aircrafts d WHERE d.aircraft_id = s.aircraft_ref_id)
