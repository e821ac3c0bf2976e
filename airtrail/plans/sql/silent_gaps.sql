-- uses: decoded, points
SELECT icao24, prev_ts AS gap_start, ts AS gap_end, ts - prev_ts AS gap_s
FROM points WHERE prev_ts IS NOT NULL AND ts - prev_ts > 1200
