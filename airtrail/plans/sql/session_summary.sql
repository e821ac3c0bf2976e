-- uses: decoded, points
WITH nw AS (SELECT icao24, session_no, count(*) AS n_waypoints FROM kept GROUP BY 1, 2)
SELECT s.icao24, s.start_ts, s.last_ts, s.last_ts - s.start_ts AS duration_s, s.n_points,
       nw.n_waypoints, s.max_altitude, s.max_velocity_kmh,
       (SELECT max(ts) FROM points) - s.last_ts > 1200 AS closed
FROM sess s JOIN nw USING (icao24, session_no)
