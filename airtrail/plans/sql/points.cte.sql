-- Session points (last arrival per code and second), gaps, session numbers and starts.
pts AS (
  SELECT icao24, "timestamp" AS ts, latitude AS lat, longitude AS lon, norm_callsign AS callsign,
         altitude, velocity_kmh
  FROM stored WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, "timestamp" ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
),
pts2 AS (
  SELECT *, lag(ts) OVER (PARTITION BY icao24 ORDER BY ts) AS prev_ts FROM pts
),
pts3 AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1200 THEN 1 ELSE 0 END)
              OVER (PARTITION BY icao24 ORDER BY ts) AS session_no
  FROM pts2
),
points AS (
  SELECT *, min(ts) OVER (PARTITION BY icao24, session_no) AS session_start FROM pts3
),
sess AS (
  SELECT icao24, session_no, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS n_points,
         arg_min(callsign, ts) FILTER (WHERE callsign IS NOT NULL) AS callsign,
         max(altitude) AS max_altitude, max(velocity_kmh) AS max_velocity_kmh
  FROM points GROUP BY icao24, session_no
),
kept AS (
  WITH RECURSIVE k(icao24, session_no, ts) AS (
    SELECT icao24, session_no, min(ts) FROM points GROUP BY icao24, session_no
    UNION ALL
    SELECT p.icao24, p.session_no, min(p.ts)
    FROM k JOIN points p ON p.icao24 = k.icao24 AND p.session_no = k.session_no AND p.ts >= k.ts + 300
    GROUP BY p.icao24, p.session_no
  )
  SELECT k.icao24, k.session_no, p.session_start, k.ts, p.lat, p.lon
  FROM k JOIN points p USING (icao24, session_no, ts)
)
