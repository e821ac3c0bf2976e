WITH kept AS (
  SELECT transponder_hex, min(aircraft_id) AS kept_id FROM dim_aircrafts
  WHERE transponder_hex IS NOT NULL GROUP BY transponder_hex HAVING count(DISTINCT aircraft_id) > 1),
ids AS (SELECT DISTINCT aircraft_id, kept_id, transponder_hex FROM dim_aircrafts JOIN kept USING (transponder_hex)
        WHERE aircraft_id IS NOT NULL),
live AS (
  SELECT kept_id, arg_min(aircraft_ref_id, place) AS live_from_id
  FROM (SELECT kept_id, aircraft_ref_id, row_number() OVER (
          PARTITION BY kept_id ORDER BY last_contact_ts DESC NULLS LAST, aircraft_ref_id) AS place
        FROM live_status JOIN ids ON aircraft_ref_id = aircraft_id)
  GROUP BY kept_id),
flights AS (SELECT aircraft_ref_id, count(*) AS n FROM flight_sessions GROUP BY aircraft_ref_id)
SELECT aircraft_id AS removed_id, kept_id, transponder_hex, coalesce(n, 0) AS n_flights, live_from_id
FROM ids LEFT JOIN live USING (kept_id) LEFT JOIN flights ON aircraft_ref_id = aircraft_id
WHERE aircraft_id <> kept_id
