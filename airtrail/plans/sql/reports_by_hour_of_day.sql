-- uses: decoded
SELECT CAST(floor("timestamp" / 3600) % 24 AS INTEGER) AS hour_of_day, count(*) AS n_reports,
       count(DISTINCT icao24) AS n_aircraft, count(DISTINCT floor("timestamp" / 86400)) AS n_days
FROM stored WHERE "timestamp" IS NOT NULL GROUP BY 1
