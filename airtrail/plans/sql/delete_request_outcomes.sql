WITH refused AS (
  SELECT DISTINCT aircraft_id FROM delete_requests
  WHERE aircraft_id IN (SELECT aircraft_id FROM dim_aircrafts)
    AND aircraft_id IN (SELECT aircraft_ref_id FROM flight_sessions WHERE aircraft_ref_id IS NOT NULL)
)
SELECT request_id, aircraft_id,
  CASE WHEN aircraft_id IS NULL THEN 'no_id'
       WHEN aircraft_id NOT IN (SELECT aircraft_id FROM dim_aircrafts WHERE aircraft_id IS NOT NULL) THEN 'unknown'
       WHEN aircraft_id IN (SELECT aircraft_id FROM refused) THEN 'refused'
       WHEN request_id = min(request_id) OVER (PARTITION BY aircraft_id) THEN 'deleted'
       ELSE 'repeat' END AS outcome
FROM delete_requests
