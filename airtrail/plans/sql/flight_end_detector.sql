WITH ref_time AS (SELECT max(last_contact_ts) AS t FROM live_status),
stale AS (
  SELECT aircraft_ref_id, last_contact_ts FROM live_status
  WHERE last_contact_ts IS NOT NULL AND (SELECT t FROM ref_time) - last_contact_ts > 1200
),
c AS (
  SELECT s.aircraft_ref_id,
         coalesce(l.last_contact_ts * 1000000, list_max(list_transform(s.route_waypoints, lambda w: w.ts)) * 1000000,
                  epoch_us(s.start_time)) AS last_us
  FROM flight_sessions s LEFT JOIN live_status l ON l.aircraft_ref_id = s.aircraft_ref_id
  WHERE s.end_time IS NULL
),
closed AS (
  SELECT aircraft_ref_id, count(*) AS n FROM c
  WHERE (SELECT t FROM ref_time) * 1000000 - last_us > 1200000000 GROUP BY 1
)
SELECT s.aircraft_ref_id, s.last_contact_ts, coalesce(c.n, 0) AS n_closed
FROM stale s LEFT JOIN closed c USING (aircraft_ref_id)
