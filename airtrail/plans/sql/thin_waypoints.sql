-- uses: decoded, points
SELECT icao24, session_start, ts, lat, lon FROM kept
