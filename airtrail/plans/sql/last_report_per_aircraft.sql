-- uses: decoded
SELECT icao24, "partition", "offset", norm_callsign AS callsign, latitude, longitude, altitude,
       velocity_kmh, true_track, "timestamp"
FROM stored
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
