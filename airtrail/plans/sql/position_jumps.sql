-- uses: decoded, usable_points
SELECT icao24, ts0 AS from_ts, ts AS to_ts, d AS distance_m, d / (ts - ts0) * 3.6 AS speed_kmh
FROM (
  SELECT *, 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
              + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS d
  FROM pairs WHERE ts0 IS NOT NULL
)
WHERE d / (ts - ts0) * 3.6 > 1500
