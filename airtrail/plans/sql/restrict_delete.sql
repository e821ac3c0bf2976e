SELECT r.aircraft_id, (SELECT count(*) FROM flight_sessions s WHERE s.aircraft_ref_id = r.aircraft_id) AS n_sessions,
       count(*) AS n_requests
FROM delete_requests r
WHERE r.aircraft_id IN (SELECT aircraft_id FROM dim_aircrafts)
  AND r.aircraft_id IN (SELECT aircraft_ref_id FROM flight_sessions WHERE aircraft_ref_id IS NOT NULL)
GROUP BY r.aircraft_id
