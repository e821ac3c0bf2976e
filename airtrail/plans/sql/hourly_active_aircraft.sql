-- uses: decoded
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS hour,
       count(DISTINCT icao24) AS n_aircraft, count(*) AS n_reports
FROM stored WHERE "timestamp" IS NOT NULL GROUP BY 1
