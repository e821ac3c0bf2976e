-- uses: polls
SELECT poll_id, pos, icao24, callsign, origin_country, "timestamp", longitude, latitude, altitude, velocity, true_track
FROM pub
