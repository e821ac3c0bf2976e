-- Points without an impossible position or time, each with the previous one of its aircraft.
usable AS (
  SELECT * FROM stored
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND abs("timestamp" - epoch_us(arrival) / 1000000) <= 86400
),
usable_points AS (
  SELECT icao24, "timestamp" AS ts, latitude AS lat, longitude AS lon, altitude FROM usable
  QUALIFY row_number() OVER (PARTITION BY icao24, "timestamp" ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
),
pairs AS (
  SELECT *, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(altitude) OVER w AS altitude0
  FROM usable_points WINDOW w AS (PARTITION BY icao24 ORDER BY ts)
)
