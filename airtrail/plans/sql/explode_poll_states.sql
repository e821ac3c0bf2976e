-- uses: polls
SELECT poll_id, pos, polled_at, icao24, callsign, origin_country, "timestamp", longitude, latitude, altitude, velocity, true_track
FROM states WHERE valid
