-- uses: decoded
SELECT icao24, "partition", "offset", arrival, origin_country, "timestamp"
FROM stored
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival, "partition", "offset") = 1
