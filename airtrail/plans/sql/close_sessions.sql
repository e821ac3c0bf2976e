WITH c AS (
  SELECT s.session_uuid, s.end_time,
         coalesce(l.last_contact_ts * 1000000, list_max(list_transform(s.route_waypoints, lambda w: w.ts)) * 1000000,
                  epoch_us(s.start_time)) AS last_us
  FROM flight_sessions s LEFT JOIN live_status l ON l.aircraft_ref_id = s.aircraft_ref_id
)
SELECT session_uuid,
       CASE WHEN end_time IS NOT NULL THEN end_time
            WHEN (SELECT max(last_contact_ts) FROM live_status) * 1000000 - last_us > 1200000000 THEN make_timestamptz(last_us)
       END AS end_time
FROM c
