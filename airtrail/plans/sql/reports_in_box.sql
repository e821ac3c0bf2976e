-- uses: decoded
SELECT "partition", "offset", icao24, "timestamp", latitude, longitude
FROM decoded
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 45.8 AND 47.8 AND longitude BETWEEN 5.9 AND 10.5
