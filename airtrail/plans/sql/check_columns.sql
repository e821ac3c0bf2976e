SELECT 'dim_aircrafts' AS table_name, CAST(aircraft_id AS VARCHAR) AS row_key, 'transponder_hex' AS column_name, 'too_long' AS rule
FROM dim_aircrafts WHERE length(rtrim(transponder_hex, ' ')) > 24
UNION ALL
SELECT 'dim_aircrafts', CAST(aircraft_id AS VARCHAR), 'origin_country', 'too_long'
FROM dim_aircrafts WHERE length(rtrim(origin_country, ' ')) > 100
UNION ALL
SELECT 'live_status', CAST(aircraft_ref_id AS VARCHAR), 'callsign', 'too_long'
FROM live_status WHERE length(rtrim(callsign, ' ')) > 20
UNION ALL
SELECT 'flight_sessions', session_uuid, 'callsign', 'too_long'
FROM flight_sessions WHERE length(rtrim(callsign, ' ')) > 20
UNION ALL
SELECT 'flight_sessions', session_uuid, 'aircraft_ref_id', 'null'
FROM flight_sessions WHERE aircraft_ref_id IS NULL
