-- uses: decoded, points
SELECT icao24, count(*) AS n_sessions, CAST(sum(last_ts - start_ts) AS BIGINT) AS airborne_s,
       CAST(sum(n_points) AS BIGINT) AS n_points, min(start_ts) AS first_ts, max(last_ts) AS last_ts
FROM sess GROUP BY icao24
