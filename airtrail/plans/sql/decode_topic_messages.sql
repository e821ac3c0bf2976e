-- uses: decoded
SELECT "partition", "offset", arrival, icao24, callsign, origin_country, longitude, latitude,
       altitude, velocity, true_track, "timestamp", velocity_kmh, accepted
FROM decoded
