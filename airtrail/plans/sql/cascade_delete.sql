WITH ids AS (
  SELECT DISTINCT aircraft_id FROM delete_requests
  WHERE aircraft_id IN (SELECT aircraft_id FROM dim_aircrafts)
    AND aircraft_id NOT IN (SELECT aircraft_ref_id FROM flight_sessions WHERE aircraft_ref_id IS NOT NULL)
)
SELECT 'dim_aircrafts' AS table_name, aircraft_id FROM dim_aircrafts WHERE aircraft_id IN (SELECT aircraft_id FROM ids)
UNION ALL
SELECT 'live_status', aircraft_ref_id FROM live_status WHERE aircraft_ref_id IN (SELECT aircraft_id FROM ids)
