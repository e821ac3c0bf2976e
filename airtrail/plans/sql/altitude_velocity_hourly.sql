-- uses: decoded
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS hour, count(*) AS n_reports,
       count(altitude) FILTER (WHERE NOT isnan(altitude)) AS n_altitude,
       avg(altitude) FILTER (WHERE NOT isnan(altitude)) AS avg_altitude,
       max(altitude) FILTER (WHERE NOT isnan(altitude)) AS max_altitude,
       avg(velocity_kmh) FILTER (WHERE NOT isnan(velocity_kmh)) AS avg_velocity_kmh
FROM stored WHERE "timestamp" IS NOT NULL GROUP BY 1
