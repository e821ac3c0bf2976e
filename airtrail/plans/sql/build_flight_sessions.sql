-- uses: decoded, merged_dimension, points
WITH routes AS (
  SELECT icao24, session_no, list(struct_pack(ts := ts, lat := lat, lon := lon) ORDER BY ts) AS route_waypoints
  FROM kept GROUP BY 1, 2
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
         || substr('89ab89ab89ab89ab', CAST('0x' || substr(h, 17, 1) AS INTEGER) + 1, 1) || substr(h, 18, 3)
         || '-' || substr(h, 21, 12) AS session_uuid,
       aircraft_ref_id, callsign, start_time, end_time, route_waypoints
FROM (
SELECT md5(s.icao24 || ':' || CAST(s.start_ts AS VARCHAR)) AS h, c.aircraft_id AS aircraft_ref_id, s.callsign, to_timestamp(s.start_ts) AS start_time,
       CASE WHEN (SELECT max(ts) FROM points) - s.last_ts > 1200 THEN to_timestamp(s.last_ts) END AS end_time,
       r.route_waypoints
FROM sess s JOIN routes r USING (icao24, session_no) JOIN code_id c ON c.transponder_hex = s.icao24
)
