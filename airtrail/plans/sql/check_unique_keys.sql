SELECT 'dim_aircrafts' AS table_name, 'aircraft_id' AS column_name, CAST(aircraft_id AS VARCHAR) AS value, count(*) AS n_rows
FROM dim_aircrafts GROUP BY aircraft_id HAVING count(*) > 1 OR aircraft_id IS NULL
UNION ALL
SELECT 'dim_aircrafts', 'transponder_hex', transponder_hex, count(*)
FROM dim_aircrafts WHERE transponder_hex IS NOT NULL GROUP BY transponder_hex HAVING count(*) > 1
UNION ALL
SELECT 'live_status', 'aircraft_ref_id', CAST(aircraft_ref_id AS VARCHAR), count(*)
FROM live_status GROUP BY aircraft_ref_id HAVING count(*) > 1 OR aircraft_ref_id IS NULL
UNION ALL
SELECT 'flight_sessions', 'session_uuid', session_uuid, count(*)
FROM flight_sessions GROUP BY session_uuid HAVING count(*) > 1 OR session_uuid IS NULL
